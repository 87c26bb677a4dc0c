-- Rows breaking each kind of declared rule, per table.
WITH pk AS (
    SELECT 'suppliers' AS t, count(*) AS n FROM suppliers GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'brands', count(*) FROM brands GROUP BY brand_id HAVING brand_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'warehouses', count(*) FROM warehouses GROUP BY warehouse_id HAVING warehouse_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'customers', count(*) FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'products', count(*) FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'customer_orders', count(*) FROM customer_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'order_items', count(*) FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'inventory_ledger', count(*) FROM inventory_ledger GROUP BY ledger_id HAVING ledger_id IS NULL OR count(*) > 1
), uq AS (
    SELECT 'products' AS t, count(*) AS n FROM products GROUP BY sku HAVING count(*) > 1
), fk AS (
    SELECT 'products' AS t, count(*) AS n FROM products c
    WHERE c.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands p WHERE p.brand_id = c.brand_id)
    UNION ALL SELECT 'products', count(*) FROM products c
    WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = c.supplier_id)
    UNION ALL SELECT 'customer_orders', count(*) FROM customer_orders c
    WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)
    UNION ALL SELECT 'order_items', count(*) FROM order_items c
    WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'order_items', count(*) FROM order_items c
    WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
    UNION ALL SELECT 'inventory_ledger', count(*) FROM inventory_ledger c
    WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouses p WHERE p.warehouse_id = c.warehouse_id)
    UNION ALL SELECT 'inventory_ledger', count(*) FROM inventory_ledger c
    WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
), ck AS (
    SELECT 'products' AS t, count(*) AS n FROM products WHERE NOT (unit_price >= 0 AND unit_cost >= 0)
    UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE NOT (quantity > 0)
), bd AS (
    SELECT 'suppliers' AS t, count(DISTINCT supplier_id) AS n FROM suppliers
    WHERE length(supplier_name) > 100 OR length(country) > 50
    UNION ALL SELECT 'brands', count(DISTINCT brand_id) FROM brands
    WHERE length(brand_name) > 50 OR length(target_audience) > 50
    UNION ALL SELECT 'warehouses', count(DISTINCT warehouse_id) FROM warehouses
    WHERE length(location_name) > 50 OR length(city) > 50 OR length(warehouse_type) > 20
    UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM customers
    WHERE length(first_name) > 50 OR length(last_name) > 50 OR length(segment) > 20
    UNION ALL SELECT 'products', count(DISTINCT product_id) FROM products
    WHERE length(sku) > 30 OR length(product_name) > 100 OR length(category) > 50 OR abs(weight_kg) >= 1000
    UNION ALL SELECT 'customer_orders', count(DISTINCT order_id) FROM customer_orders WHERE length(status) > 20
    UNION ALL SELECT 'inventory_ledger', count(DISTINCT ledger_id) FROM inventory_ledger WHERE length(transaction_type) > 50
), kinds AS (
    SELECT t, 'primary_key' AS k, sum(n) AS v FROM pk GROUP BY t
    UNION ALL SELECT t, 'unique', sum(n) FROM uq GROUP BY t
    UNION ALL SELECT t, 'foreign_key', sum(n) FROM fk GROUP BY t
    UNION ALL SELECT t, 'check', sum(n) FROM ck GROUP BY t
    UNION ALL SELECT t, 'bounds', sum(n) FROM bd GROUP BY t
)
SELECT t AS table_name, k AS check_kind, CAST(v AS BIGINT) AS violations FROM kinds WHERE v > 0
