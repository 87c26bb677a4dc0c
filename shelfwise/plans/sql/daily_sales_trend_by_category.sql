-- Daily sale units per category against the truncated mean of its last seven sale days.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), d AS (
    SELECT p.category, CAST(l.transaction_date AS DATE) AS sale_date, abs(sum(l.quantity_change)) AS units
    FROM l JOIN products p ON l.product_id = p.product_id
    WHERE l.transaction_type = 'SALE' AND l.transaction_date IS NOT NULL
    GROUP BY 1, 2
), w AS (
    SELECT *, sum(units) OVER fr AS s, count(units) OVER fr AS c
    FROM d
    WINDOW fr AS (PARTITION BY category ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT category, sale_date, CAST(units AS BIGINT) AS units,
       CASE WHEN c = 0 THEN NULL ELSE CAST(s AS BIGINT) // c END AS moving_avg_units,
       CASE WHEN units > CAST(s AS BIGINT) // c THEN 'ABOVE TREND' ELSE 'BELOW TREND' END AS trend
FROM w
