-- Per returned order: referencing movements, units sold and units returned.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT o.order_id, o.order_date, CAST(count(*) AS BIGINT) AS movements,
       CAST(coalesce(abs(sum(CASE WHEN l.transaction_type = 'SALE' THEN l.quantity_change END)), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(CASE WHEN l.transaction_type = 'RETURN' THEN l.quantity_change END), 0) AS BIGINT) AS units_returned
FROM customer_orders o JOIN l ON o.order_id = l.reference_id
WHERE o.status = 'RETURNED'
GROUP BY o.order_id, o.order_date
