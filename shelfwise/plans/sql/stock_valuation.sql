-- Stock on hand per location, product name, SKU and unit cost at 2024-07-01 00:00, with its cost value.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT w.location_name, p.product_name, p.sku,
       CAST(sum(l.quantity_change) AS BIGINT) AS quantity,
       CAST(CAST(sum(l.quantity_change) AS BIGINT) * p.unit_cost AS DECIMAL(38,2)) AS stock_value
FROM l
JOIN products p ON l.product_id = p.product_id
JOIN warehouses w ON l.warehouse_id = w.warehouse_id
WHERE l.transaction_date <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY w.location_name, p.product_name, p.sku, p.unit_cost
HAVING sum(l.quantity_change) > 0
