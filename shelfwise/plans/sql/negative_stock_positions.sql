-- Positions whose end-of-day stock falls below zero: first such date and the lowest balance.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), d AS (
    SELECT warehouse_id, product_id, CAST(transaction_date AS DATE) AS stock_date, sum(quantity_change) AS net_change
    FROM l
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity_change IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2, 3
), b AS (
    SELECT *, sum(net_change) OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS on_hand
    FROM d
)
SELECT warehouse_id, product_id, min(stock_date) AS first_negative_date, CAST(min(on_hand) AS BIGINT) AS lowest_on_hand
FROM b WHERE on_hand < 0
GROUP BY 1, 2
