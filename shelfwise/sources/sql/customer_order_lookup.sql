-- Order ids, dates and totals of customer 1.
SELECT order_id, order_date, total_amount FROM customer_orders WHERE customer_id = 1
