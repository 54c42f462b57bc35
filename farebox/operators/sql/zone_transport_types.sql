-- Distinct transport type names with a station in each fare zone.
SELECT DISTINCT s.zone_id, tt.name AS type
FROM station s JOIN transport_type tt ON tt.code = s.type_code JOIN fare_zone z ON z.id = s.zone_id
ORDER BY zone_id, type
