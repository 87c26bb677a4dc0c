-- Raw products that satisfy the declared key, sizes, checks, links and unique SKU (lowest id wins).
WITH d AS (SELECT DISTINCT * FROM products),
shared AS (SELECT product_id FROM d WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1),
ok AS (
    SELECT d.* FROM d
    WHERE d.product_id IS NOT NULL AND d.product_id NOT IN (SELECT product_id FROM shared)
      AND coalesce(length(d.sku) <= 30, true)
      AND coalesce(length(d.product_name) <= 100, true)
      AND coalesce(length(d.category) <= 50, true)
      AND coalesce(abs(d.weight_kg) < 1000, true)
      AND NOT coalesce(NOT (d.unit_price >= 0 AND d.unit_cost >= 0), false)
      AND (d.brand_id IS NULL OR d.brand_id IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL))
      AND (d.supplier_id IS NULL OR d.supplier_id IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY product_id) AS rn FROM ok
)
SELECT product_id, sku, product_name, brand_id, supplier_id, category, unit_cost, unit_price,
       CAST(weight_kg AS DECIMAL(5,2)) AS weight_kg, is_active
FROM ranked WHERE rn = 1
