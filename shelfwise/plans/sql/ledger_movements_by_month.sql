-- Movements and net units per month and movement type as stored.
WITH l AS (SELECT DISTINCT * FROM inventory_ledger)
SELECT strftime(transaction_date, '%Y-%m') AS period, transaction_type,
       CAST(count(*) AS BIGINT) AS movements, CAST(sum(quantity_change) AS BIGINT) AS net_units
FROM l
GROUP BY 1, 2
