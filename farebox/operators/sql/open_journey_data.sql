-- Journeys per month between stations, or zones where fewer than 10 travelers went.
WITH j AS (SELECT DISTINCT j.id, j.traveler_id, year(start_time)::INT AS year, month(start_time)::INT AS month,
                  start_station AS a, end_station AS b, s.zone_id AS za, e.zone_id AS zb
           FROM journey j JOIN station s ON s.id = start_station JOIN station e ON e.id = end_station),
one AS (SELECT year, month, a, b, za, zb, count(*) AS n FROM j GROUP BY ALL HAVING count(DISTINCT traveler_id) >= 10),
j2 AS (SELECT * FROM j ANTI JOIN one USING (year, month, a, b)),
two AS (SELECT year, month, a, za, zb, count(*) AS n FROM j2 GROUP BY ALL HAVING count(DISTINCT traveler_id) >= 10),
j3 AS (SELECT * FROM j2 ANTI JOIN two USING (year, month, a, zb)),
three AS (SELECT year, month, za, zb, count(*) AS n FROM j3 GROUP BY ALL HAVING count(DISTINCT traveler_id) >= 10)
SELECT year, month, 1 AS level, a AS from_station, b AS to_station, za AS from_zone, zb AS to_zone, n AS journeys FROM one
UNION ALL SELECT year, month, 2, a, NULL, za, zb, n FROM two
UNION ALL SELECT year, month, 3, NULL, NULL, za, zb, n FROM three
