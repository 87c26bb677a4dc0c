-- Product id pairs whose line-pair count reaches 0.05 percent of all line pairs.
WITH i AS (SELECT DISTINCT * FROM order_items), f AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS frequency
    FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
), t AS (
    SELECT *, sum(frequency) OVER () AS total FROM f
)
SELECT product_a, product_b, CAST(frequency AS BIGINT) AS frequency_estimate
FROM t WHERE frequency * 10000 >= 5 * total
