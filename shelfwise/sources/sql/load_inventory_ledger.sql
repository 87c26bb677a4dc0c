-- Raw ledger movements, re-deliveries collapsed, that satisfy the key, both links and the type size.
WITH d AS (SELECT DISTINCT * FROM inventory_ledger),
shared AS (SELECT ledger_id FROM d WHERE ledger_id IS NOT NULL GROUP BY ledger_id HAVING count(*) > 1)
SELECT * FROM d
WHERE ledger_id IS NOT NULL AND ledger_id NOT IN (SELECT ledger_id FROM shared)
  AND (warehouse_id IS NULL OR warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL))
  AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
  AND coalesce(length(transaction_type) <= 50, true)
