-- Stations with their fare zone name.
SELECT s.id, s.name AS station, z.name AS zone
FROM station s JOIN fare_zone z ON z.id = s.zone_id
ORDER BY z.id, s.name, s.id
