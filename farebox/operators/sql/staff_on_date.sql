-- Logins of contracts in force on 2024-01-01, the end day included.
SELECT id AS contract_id, login FROM contract
WHERE date_start <= DATE '2024-01-01' AND (date_end IS NULL OR date_end >= DATE '2024-01-01')
ORDER BY login, contract_id
