-- Stock on hand, movement count and last movement per warehouse and product, re-deliveries counted once.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT warehouse_id, product_id, CAST(sum(quantity_change) AS BIGINT) AS on_hand,
       CAST(count(*) AS BIGINT) AS movements, max(transaction_date) AS last_movement
FROM l
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY warehouse_id, product_id
