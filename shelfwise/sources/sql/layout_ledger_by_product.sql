-- The ledger, unchanged.
SELECT * FROM inventory_ledger
