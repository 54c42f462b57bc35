-- Discount of each employee's covering contract on 2024-01-01.
SELECT traveler_id, contract_id, service, discount FROM (
  SELECT c.employee_id AS traveler_id, c.id AS contract_id, c.service_name AS service, d.discount,
         row_number() OVER (PARTITION BY c.employee_id ORDER BY c.date_start DESC, c.id DESC) AS rn
  FROM contract c JOIN department d ON d.name = c.service_name
  WHERE c.date_start <= DATE '2024-01-01' AND (c.date_end IS NULL OR c.date_end >= DATE '2024-01-01'))
WHERE rn = 1
