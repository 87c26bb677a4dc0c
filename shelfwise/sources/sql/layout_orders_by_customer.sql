-- The orders, unchanged.
SELECT * FROM customer_orders
