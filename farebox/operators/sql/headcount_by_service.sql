-- Open contracts per department, zeros included.
SELECT d.name AS service, count(c.id)::BIGINT AS nb
FROM department d LEFT JOIN contract c ON c.service_name = d.name AND c.date_end IS NULL
GROUP BY d.id, d.name ORDER BY service
