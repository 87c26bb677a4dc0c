-- Values too long or too large for their declared column type.
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, supplier_id AS row_id, supplier_name AS bad_value FROM suppliers WHERE length(supplier_name) > 100
UNION ALL SELECT 'suppliers', 'country', supplier_id, country FROM suppliers WHERE length(country) > 50
UNION ALL SELECT 'brands', 'brand_name', brand_id, brand_name FROM brands WHERE length(brand_name) > 50
UNION ALL SELECT 'brands', 'target_audience', brand_id, target_audience FROM brands WHERE length(target_audience) > 50
UNION ALL SELECT 'warehouses', 'location_name', warehouse_id, location_name FROM warehouses WHERE length(location_name) > 50
UNION ALL SELECT 'warehouses', 'city', warehouse_id, city FROM warehouses WHERE length(city) > 50
UNION ALL SELECT 'warehouses', 'warehouse_type', warehouse_id, warehouse_type FROM warehouses WHERE length(warehouse_type) > 20
UNION ALL SELECT 'customers', 'first_name', customer_id, first_name FROM customers WHERE length(first_name) > 50
UNION ALL SELECT 'customers', 'last_name', customer_id, last_name FROM customers WHERE length(last_name) > 50
UNION ALL SELECT 'customers', 'segment', customer_id, segment FROM customers WHERE length(segment) > 20
UNION ALL SELECT 'products', 'sku', product_id, sku FROM products WHERE length(sku) > 30
UNION ALL SELECT 'products', 'product_name', product_id, product_name FROM products WHERE length(product_name) > 100
UNION ALL SELECT 'products', 'category', product_id, category FROM products WHERE length(category) > 50
UNION ALL SELECT 'products', 'weight_kg', product_id, CAST(weight_kg AS VARCHAR) FROM products WHERE abs(weight_kg) >= 1000
UNION ALL SELECT 'customer_orders', 'status', order_id, status FROM customer_orders WHERE length(status) > 20
UNION ALL SELECT 'inventory_ledger', 'transaction_type', ledger_id, transaction_type FROM inventory_ledger WHERE length(transaction_type) > 50
