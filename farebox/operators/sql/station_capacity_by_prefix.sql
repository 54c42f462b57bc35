-- Stations whose name starts with A or a, with their type's capacity.
SELECT s.id, s.name AS station, tt.capacity
FROM station s JOIN transport_type tt ON tt.code = s.type_code
WHERE left(s.name, 1) IN ('A', 'a')
ORDER BY station, capacity, id
