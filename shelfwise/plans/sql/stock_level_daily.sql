-- End-of-day stock per warehouse and product on each day it moves.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), d AS (
    SELECT warehouse_id, product_id, CAST(transaction_date AS DATE) AS stock_date,
           count(*) AS movements, sum(quantity_change) AS net_change
    FROM l
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND quantity_change IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT warehouse_id, product_id, stock_date, CAST(movements AS BIGINT) AS movements, CAST(net_change AS BIGINT) AS net_change,
       CAST(sum(net_change) OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_hand
FROM d
