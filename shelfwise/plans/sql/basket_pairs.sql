-- Line-pair counts of product pairs sharing an order, lower product id first, shown by name.
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT p1.product_name AS name_a, p2.product_name AS name_b, CAST(count(*) AS BIGINT) AS frequency
FROM i a
JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN products p1 ON a.product_id = p1.product_id
JOIN products p2 ON b.product_id = p2.product_id
GROUP BY a.product_id, b.product_id, p1.product_name, p2.product_name
