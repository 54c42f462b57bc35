-- Distinct lower-cased names of stations in each traveler's town.
SELECT DISTINCT t.id AS traveler_id, lower(s.name) AS station
FROM traveler t JOIN station s ON s.town = t.town
ORDER BY traveler_id, station
