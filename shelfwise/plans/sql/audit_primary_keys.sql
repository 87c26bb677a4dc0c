-- NULL or repeated primary-key values of the eight tables.
SELECT 'suppliers' AS table_name, 'supplier_id' AS key_column, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM suppliers GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
UNION ALL SELECT 'brands', 'brand_id', brand_id, count(*) FROM brands GROUP BY brand_id HAVING brand_id IS NULL OR count(*) > 1
UNION ALL SELECT 'warehouses', 'warehouse_id', warehouse_id, count(*) FROM warehouses GROUP BY warehouse_id HAVING warehouse_id IS NULL OR count(*) > 1
UNION ALL SELECT 'customers', 'customer_id', customer_id, count(*) FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL SELECT 'products', 'product_id', product_id, count(*) FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'customer_orders', 'order_id', order_id, count(*) FROM customer_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL SELECT 'order_items', 'order_item_id', order_item_id, count(*) FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
UNION ALL SELECT 'inventory_ledger', 'ledger_id', ledger_id, count(*) FROM inventory_ledger GROUP BY ledger_id HAVING ledger_id IS NULL OR count(*) > 1
