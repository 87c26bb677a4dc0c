-- Rows read, repeated, rejected and accepted per table when loading parents first.
WITH
s_d AS (SELECT DISTINCT * FROM suppliers),
s_ok AS (SELECT * FROM s_d WHERE supplier_id IS NOT NULL
    AND supplier_id NOT IN (SELECT supplier_id FROM s_d WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND coalesce(length(supplier_name) <= 100, true) AND coalesce(length(country) <= 50, true)),
b_d AS (SELECT DISTINCT * FROM brands),
b_ok AS (SELECT * FROM b_d WHERE brand_id IS NOT NULL
    AND brand_id NOT IN (SELECT brand_id FROM b_d WHERE brand_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND coalesce(length(brand_name) <= 50, true) AND coalesce(length(target_audience) <= 50, true)),
w_d AS (SELECT DISTINCT * FROM warehouses),
w_ok AS (SELECT * FROM w_d WHERE warehouse_id IS NOT NULL
    AND warehouse_id NOT IN (SELECT warehouse_id FROM w_d WHERE warehouse_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND coalesce(length(location_name) <= 50, true) AND coalesce(length(city) <= 50, true)
    AND coalesce(length(warehouse_type) <= 20, true)),
c_d AS (SELECT DISTINCT * FROM customers),
c_ok AS (SELECT * FROM c_d WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM c_d WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND coalesce(length(first_name) <= 50, true) AND coalesce(length(last_name) <= 50, true)
    AND coalesce(length(segment) <= 20, true)),
p_d AS (SELECT DISTINCT * FROM products),
p_pass AS (SELECT * FROM p_d WHERE product_id IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM p_d WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND coalesce(length(sku) <= 30, true) AND coalesce(length(product_name) <= 100, true)
    AND coalesce(length(category) <= 50, true) AND coalesce(abs(weight_kg) < 1000, true)
    AND NOT coalesce(NOT (unit_price >= 0 AND unit_cost >= 0), false)
    AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM b_ok))
    AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM s_ok))),
p_ok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY product_id) AS rn FROM p_pass) WHERE rn = 1),
o_d AS (SELECT DISTINCT * FROM customer_orders),
o_ok AS (SELECT * FROM o_d WHERE order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM o_d WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c_ok))
    AND coalesce(length(status) <= 20, true)),
i_d AS (SELECT DISTINCT * FROM order_items),
i_ok AS (SELECT * FROM i_d WHERE order_item_id IS NOT NULL
    AND order_item_id NOT IN (SELECT order_item_id FROM i_d WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND (order_id IS NULL OR order_id IN (SELECT order_id FROM o_ok))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM p_ok))
    AND NOT coalesce(NOT (quantity > 0), false)),
l_d AS (SELECT DISTINCT * FROM inventory_ledger),
l_ok AS (SELECT * FROM l_d WHERE ledger_id IS NOT NULL
    AND ledger_id NOT IN (SELECT ledger_id FROM l_d WHERE ledger_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    AND (warehouse_id IS NULL OR warehouse_id IN (SELECT warehouse_id FROM w_ok))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM p_ok))
    AND coalesce(length(transaction_type) <= 50, true)),
counts AS (
    SELECT 'suppliers' AS t, (SELECT count(*) FROM suppliers) AS r, (SELECT count(*) FROM s_d) AS d, (SELECT count(*) FROM s_ok) AS a
    UNION ALL SELECT 'brands', (SELECT count(*) FROM brands), (SELECT count(*) FROM b_d), (SELECT count(*) FROM b_ok)
    UNION ALL SELECT 'warehouses', (SELECT count(*) FROM warehouses), (SELECT count(*) FROM w_d), (SELECT count(*) FROM w_ok)
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM c_d), (SELECT count(*) FROM c_ok)
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p_d), (SELECT count(*) FROM p_ok)
    UNION ALL SELECT 'customer_orders', (SELECT count(*) FROM customer_orders), (SELECT count(*) FROM o_d), (SELECT count(*) FROM o_ok)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM i_d), (SELECT count(*) FROM i_ok)
    UNION ALL SELECT 'inventory_ledger', (SELECT count(*) FROM inventory_ledger), (SELECT count(*) FROM l_d), (SELECT count(*) FROM l_ok)
)
SELECT t AS table_name, CAST(r AS BIGINT) AS rows_read, CAST(r - d AS BIGINT) AS rows_repeated,
       CAST(d - a AS BIGINT) AS rows_rejected, CAST(a AS BIGINT) AS rows_accepted
FROM counts
