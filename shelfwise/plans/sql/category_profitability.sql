-- Sales units, revenue, cost, profit and margin per product category.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger), g AS (
    SELECT p.category,
           abs(sum(l.quantity_change)) AS units_sold,
           sum(abs(l.quantity_change) * p.unit_price) AS revenue,
           sum(abs(l.quantity_change) * p.unit_cost) AS cost
    FROM l JOIN products p ON l.product_id = p.product_id
    WHERE l.transaction_type = 'SALE'
    GROUP BY p.category
)
SELECT category, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS profit,
       CASE WHEN (revenue) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((revenue - cost) * 100 AS HUGEINT)) * sign(CAST((revenue) * 100 AS HUGEINT)) * ((abs(CAST((revenue - cost) * 100 AS HUGEINT)) * 20000 + abs(CAST((revenue) * 100 AS HUGEINT))) // (2 * abs(CAST((revenue) * 100 AS HUGEINT)))) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS margin_pct
FROM g
