-- Each product's five most frequent basket partners.
WITH i AS (SELECT DISTINCT * FROM order_items), known AS (
    SELECT i.* FROM i WHERE i.product_id IN (SELECT product_id FROM products) AND i.order_id IS NOT NULL
), f AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS frequency
    FROM known a JOIN known b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY frequency DESC, partner_id ASC) AS partner_rank FROM f
)
SELECT product_id, CAST(partner_rank AS BIGINT) AS partner_rank, partner_id, CAST(frequency AS BIGINT) AS frequency
FROM r WHERE partner_rank <= 5
