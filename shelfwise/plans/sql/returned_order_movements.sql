-- Ledger movements referencing orders with status RETURNED.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT o.order_id, o.order_date, o.status AS order_status,
       l.transaction_type, l.quantity_change, l.transaction_date
FROM customer_orders o JOIN l ON o.order_id = l.reference_id
WHERE o.status = 'RETURNED'
