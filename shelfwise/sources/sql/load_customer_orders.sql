-- Raw orders that satisfy the declared key, customer link and status size.
WITH d AS (SELECT DISTINCT * FROM customer_orders),
shared AS (SELECT order_id FROM d WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
SELECT * FROM d
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shared)
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
  AND coalesce(length(status) <= 20, true)
