-- Zone fare of each distinct journey: sum of zone prices from the lower to
-- the higher zone id; 0 for an unknown station, NULL across a missing zone.
WITH j AS (SELECT DISTINCT id, start_station, end_station FROM journey),
z AS (SELECT j.id, a.zone_id AS za, b.zone_id AS zb, a.id IS NOT NULL AND b.id IS NOT NULL AS known
      FROM j LEFT JOIN station a ON a.id = j.start_station LEFT JOIN station b ON b.id = j.end_station),
r AS (SELECT z.id, z.known, least(za, zb) AS lo, greatest(za, zb) AS hi FROM z)
SELECT r.id,
       CASE WHEN NOT r.known THEN 0.0
            WHEN (SELECT count(*) FROM fare_zone f WHERE f.id BETWEEN r.lo AND r.hi) = r.hi - r.lo + 1
            THEN (SELECT sum(price) FROM fare_zone f WHERE f.id BETWEEN r.lo AND r.hi)
       END AS fare
FROM r
