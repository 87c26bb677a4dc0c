-- Units sold over average stock on hand per product and month it moves.
WITH l AS (
    SELECT DISTINCT * FROM inventory_ledger WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL
), m AS (
    SELECT product_id, strftime(transaction_date, '%Y-%m') AS period,
           coalesce(sum(quantity_change), 0) AS net_change,
           coalesce(sum(CASE WHEN transaction_type = 'SALE' THEN abs(quantity_change) END), 0) AS units_sold
    FROM l
    GROUP BY 1, 2
), b AS (
    SELECT *, sum(net_change) OVER (PARTITION BY product_id ORDER BY period
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing
    FROM m
)
SELECT product_id, period, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(closing - net_change AS BIGINT) AS opening_on_hand, CAST(closing AS BIGINT) AS closing_on_hand,
       CASE WHEN 2 * closing - net_change > 0
            THEN CAST(CAST((400 * CAST(units_sold AS HUGEINT) + (2 * closing - net_change))
                           // (2 * (2 * closing - net_change)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2))
       END AS turnover
FROM b
