-- Raw order lines, repeats collapsed, that satisfy the key, both links and the quantity check.
WITH d AS (SELECT DISTINCT * FROM order_items),
shared AS (SELECT order_item_id FROM d WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1)
SELECT * FROM d
WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM shared)
  AND (order_id IS NULL OR order_id IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
  AND NOT coalesce(NOT (quantity > 0), false)
