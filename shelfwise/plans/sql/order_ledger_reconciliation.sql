WITH ordered AS (
    SELECT order_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS ordered_units
    FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), moved AS (
    SELECT reference_id AS order_id, product_id,
           coalesce(-sum(quantity_change) FILTER (transaction_type = 'SALE'), 0)::BIGINT AS shipped_units,
           coalesce(sum(quantity_change) FILTER (transaction_type = 'RETURN'), 0)::BIGINT AS returned_units
    FROM (SELECT DISTINCT ledger_id, reference_id, product_id, quantity_change, transaction_type FROM inventory_ledger)
    WHERE transaction_type IN ('SALE', 'RETURN') AND reference_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT order_id, product_id, coalesce(ordered_units, 0) AS ordered_units,
           coalesce(shipped_units, 0) AS shipped_units, coalesce(returned_units, 0) AS returned_units
    FROM ordered FULL JOIN moved USING (order_id, product_id)
), judged AS (
    SELECT m.*, status, CASE WHEN status IN ('CANCELLED', 'PENDING') THEN 0 ELSE ordered_units END AS due_units
    FROM matched m LEFT JOIN customer_orders USING (order_id)
)
SELECT order_id, product_id, status, ordered_units, due_units, shipped_units, returned_units
FROM judged WHERE shipped_units <> due_units OR returned_units > shipped_units
