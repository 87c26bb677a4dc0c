-- Stock valuation rows rolled up per location name.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), v AS (
    SELECT w.location_name, sum(l.quantity_change) AS quantity,
           CAST(sum(l.quantity_change) AS BIGINT) * p.unit_cost AS stock_value
    FROM l
    JOIN products p ON l.product_id = p.product_id
    JOIN warehouses w ON l.warehouse_id = w.warehouse_id
    WHERE l.transaction_date <= TIMESTAMP '2024-07-01 00:00:00'
    GROUP BY w.location_name, p.product_name, p.sku, p.unit_cost
    HAVING sum(l.quantity_change) > 0
)
SELECT location_name, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(stock_value) AS DECIMAL(38,2)) AS stock_value
FROM v
GROUP BY location_name
