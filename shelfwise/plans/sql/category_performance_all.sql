-- Sales units and revenue per category and product name from 2023-01-01 00:00 to 2023-12-31 00:00.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT p.category, p.product_name,
       CAST(sum(abs(l.quantity_change)) AS BIGINT) AS units_sold,
       CAST(sum(abs(l.quantity_change) * p.unit_price) AS DECIMAL(38,2)) AS revenue
FROM l JOIN products p ON l.product_id = p.product_id
WHERE l.transaction_type = 'SALE'
  AND l.transaction_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
GROUP BY p.category, p.product_name
