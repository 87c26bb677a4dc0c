-- SKU values held by two or more products.
SELECT sku, CAST(count(*) AS BIGINT) AS rows FROM products GROUP BY sku HAVING count(*) > 1
