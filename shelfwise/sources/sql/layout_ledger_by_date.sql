-- The ledger, unchanged, with its transaction month.
SELECT *, strftime(transaction_date, '%Y-%m') AS transaction_month FROM inventory_ledger
