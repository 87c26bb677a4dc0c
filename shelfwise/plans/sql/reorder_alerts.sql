-- Products whose stock on hand is at most the units expected to sell during their supplier's lead time.
WITH l AS (
    SELECT DISTINCT * FROM inventory_ledger
    WHERE product_id IS NOT NULL AND transaction_date <= TIMESTAMP '2024-07-01 00:00:00'
), p AS (
    SELECT product_id,
           coalesce(sum(quantity_change), 0) AS on_hand,
           coalesce(sum(CASE WHEN transaction_type = 'SALE'
                              AND transaction_date > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 90 DAY
                             THEN abs(quantity_change) END), 0) AS units_sold
    FROM l
    GROUP BY product_id
), j AS (
    SELECT p.product_id, pr.product_name, s.supplier_name, CAST(p.on_hand AS HUGEINT) AS on_hand,
           CAST(p.units_sold AS HUGEINT) AS units_sold, s.lead_time_days
    FROM p JOIN products pr ON p.product_id = pr.product_id JOIN suppliers s ON pr.supplier_id = s.supplier_id
)
SELECT product_id, product_name, supplier_name, CAST(on_hand AS BIGINT) AS on_hand, CAST(units_sold AS BIGINT) AS units_sold,
       lead_time_days,
       CAST(CAST(CASE WHEN units_sold * lead_time_days >= 0
                      THEN (200 * units_sold * lead_time_days + 90) // 180
                      ELSE -((200 * abs(units_sold * lead_time_days) + 90) // 180) END AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS lead_time_demand,
       CAST(CAST((200 * greatest(on_hand, 0) * 90 + units_sold) // (2 * units_sold) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS days_of_cover
FROM j
WHERE units_sold > 0 AND lead_time_days IS NOT NULL AND on_hand * 90 <= units_sold * lead_time_days
