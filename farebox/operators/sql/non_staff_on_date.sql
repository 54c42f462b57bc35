-- Travelers not under contract on 2024-01-01 (end day excluded), with has_worked.
SELECT t.id, t.lastname, t.firstname,
       CASE WHEN EXISTS (SELECT 1 FROM contract c WHERE c.employee_id = t.id) THEN 'YES' ELSE 'NO' END AS has_worked
FROM traveler t
WHERE NOT EXISTS (SELECT 1 FROM contract c WHERE c.employee_id = t.id AND c.date_start <= DATE '2024-01-01'
                  AND (c.date_end IS NULL OR c.date_end > DATE '2024-01-01'))
ORDER BY has_worked DESC, lastname, firstname, id
