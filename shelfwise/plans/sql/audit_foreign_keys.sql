-- Child values of the seven declared links that match no parent row.
SELECT 'products' AS child_table, 'brand_id' AS child_column, 'brands' AS parent_table, c.brand_id AS missing_id, CAST(count(*) AS BIGINT) AS rows
FROM products c WHERE c.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands p WHERE p.brand_id = c.brand_id) GROUP BY c.brand_id
UNION ALL SELECT 'products', 'supplier_id', 'suppliers', c.supplier_id, count(*)
FROM products c WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = c.supplier_id) GROUP BY c.supplier_id
UNION ALL SELECT 'customer_orders', 'customer_id', 'customers', c.customer_id, count(*)
FROM customer_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL SELECT 'order_items', 'order_id', 'customer_orders', c.order_id, count(*)
FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL SELECT 'order_items', 'product_id', 'products', c.product_id, count(*)
FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL SELECT 'inventory_ledger', 'warehouse_id', 'warehouses', c.warehouse_id, count(*)
FROM inventory_ledger c WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_id = c.warehouse_id) GROUP BY c.warehouse_id
UNION ALL SELECT 'inventory_ledger', 'product_id', 'products', c.product_id, count(*)
FROM inventory_ledger c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
