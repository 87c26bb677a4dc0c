WITH moved AS (
    SELECT DISTINCT ledger_id, warehouse_id, product_id, quantity_change AS units, transaction_date AS came
    FROM inventory_ledger
    WHERE transaction_date <= TIMESTAMP '2024-07-01 00:00:00'
      AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity_change IS NOT NULL
), layers AS (
    SELECT warehouse_id, product_id, came, units, stock,
           least(units, stock - (sum(units) OVER newest_first - units)) AS held
    FROM (SELECT *, sum(units) OVER (PARTITION BY warehouse_id, product_id) AS stock FROM moved)
    WHERE units > 0 AND stock > 0
    WINDOW newest_first AS (PARTITION BY warehouse_id, product_id ORDER BY came DESC, ledger_id ROWS UNBOUNDED PRECEDING)
), ages AS (
    SELECT warehouse_id, product_id, any_value(stock) AS on_hand, min(came) AS oldest_in,
           sum(held * date_diff('day', came::DATE, DATE '2024-07-01')) AS unit_days,
           coalesce(sum(held) FILTER (came < TIMESTAMP '2024-04-02 00:00:00'), 0) AS aged_units
    FROM layers WHERE held > 0 GROUP BY ALL
)
SELECT warehouse_id, product_id, on_hand::BIGINT AS on_hand, oldest_in,
       (((200 * unit_days + on_hand) // (2 * on_hand))::DECIMAL(38, 0) * 0.01)::DECIMAL(38, 2) AS mean_age_days,
       aged_units::BIGINT AS aged_units, (aged_units::BIGINT * unit_cost)::DECIMAL(38, 2) AS aged_value
FROM ages LEFT JOIN products USING (product_id)
