-- Daily sale units against the truncated mean of the last seven sale days.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), d AS (
    SELECT CAST(transaction_date AS DATE) AS sale_date, abs(sum(quantity_change)) AS units
    FROM l WHERE transaction_type = 'SALE'
    GROUP BY 1
), w AS (
    SELECT sale_date, units, sum(units) OVER fr AS s, count(units) OVER fr AS c
    FROM d
    WINDOW fr AS (ORDER BY sale_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT sale_date, CAST(units AS BIGINT) AS units,
       CASE WHEN c = 0 THEN NULL ELSE CAST(s AS BIGINT) // c END AS moving_avg_units,
       CASE WHEN units > CAST(s AS BIGINT) // c THEN 'ABOVE TREND' ELSE 'BELOW TREND' END AS trend
FROM w
