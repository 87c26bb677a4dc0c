-- Raw customers that satisfy the declared key and column sizes.
WITH d AS (SELECT DISTINCT * FROM customers),
shared AS (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
SELECT * FROM d
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shared)
  AND coalesce(length(first_name) <= 50, true) AND coalesce(length(last_name) <= 50, true)
  AND coalesce(length(segment) <= 20, true)
