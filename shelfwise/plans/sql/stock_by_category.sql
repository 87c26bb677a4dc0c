-- Positions with positive stock at 2024-07-01 00:00, their units and cost value, per category.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), pos AS (
    SELECT l.warehouse_id, l.product_id, sum(l.quantity_change) AS quantity
    FROM l
    WHERE l.transaction_date <= TIMESTAMP '2024-07-01 00:00:00' AND l.warehouse_id IS NOT NULL
    GROUP BY l.warehouse_id, l.product_id
)
SELECT p.category, CAST(count(*) AS BIGINT) AS positions, CAST(sum(pos.quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(pos.quantity AS BIGINT) * p.unit_cost) AS DECIMAL(38,2)) AS stock_value
FROM pos JOIN products p ON pos.product_id = p.product_id
WHERE pos.quantity > 0
GROUP BY p.category
