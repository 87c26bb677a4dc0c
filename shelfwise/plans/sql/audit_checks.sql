-- Rows breaking the declared checks (negative price or cost; line quantity not above zero).
SELECT 'products' AS table_name, 'price_cost_nonnegative' AS check_name, product_id AS row_id
FROM products WHERE NOT (unit_price >= 0 AND unit_cost >= 0)
UNION ALL
SELECT 'order_items', 'quantity_positive', order_item_id FROM order_items WHERE NOT (quantity > 0)
