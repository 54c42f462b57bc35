-- Open contracts with the employee's name.
SELECT c.id AS contract_id, t.lastname, t.firstname, c.login, c.service_name AS service
FROM contract c JOIN traveler t ON t.id = c.employee_id
WHERE c.date_end IS NULL ORDER BY lastname, firstname, login, contract_id
