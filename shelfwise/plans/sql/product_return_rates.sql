-- Units sold and returned and the return rate per product id.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), g AS (
    SELECT p.product_id, p.product_name,
           coalesce(abs(sum(CASE WHEN l.transaction_type = 'SALE' THEN l.quantity_change END)), 0) AS units_sold,
           coalesce(sum(CASE WHEN l.transaction_type = 'RETURN' THEN l.quantity_change END), 0) AS units_returned
    FROM l JOIN products p ON l.product_id = p.product_id
    WHERE l.transaction_type IN ('SALE', 'RETURN')
    GROUP BY p.product_id, p.product_name
)
SELECT product_id, product_name, CAST(units_sold AS BIGINT) AS units_sold, CAST(units_returned AS BIGINT) AS units_returned,
       CASE WHEN (units_sold) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((units_returned) * 100 AS HUGEINT)) * sign(CAST((units_sold) * 100 AS HUGEINT)) * ((abs(CAST((units_returned) * 100 AS HUGEINT)) * 20000 + abs(CAST((units_sold) * 100 AS HUGEINT))) // (2 * abs(CAST((units_sold) * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS return_rate_pct
FROM g
