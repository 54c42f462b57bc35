-- Zone fares of all journeys per start month.
WITH j AS (SELECT DISTINCT id, start_time, start_station, end_station FROM journey),
z AS (SELECT j.id, j.start_time, a.zone_id AS za, b.zone_id AS zb, a.id IS NOT NULL AND b.id IS NOT NULL AS known
      FROM j LEFT JOIN station a ON a.id = j.start_station LEFT JOIN station b ON b.id = j.end_station),
r AS (SELECT z.*, least(za, zb) AS lo, greatest(za, zb) AS hi FROM z),
f AS (SELECT r.*, CASE WHEN NOT r.known THEN 0.0
            WHEN (SELECT count(*) FROM fare_zone f WHERE f.id BETWEEN r.lo AND r.hi) = r.hi - r.lo + 1
            THEN (SELECT sum(price) FROM fare_zone f WHERE f.id BETWEEN r.lo AND r.hi) END AS fare FROM r)
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*)::BIGINT AS journeys,
       count(*) FILTER (WHERE fare IS NULL)::BIGINT AS unpriced, coalesce(sum(fare), 0.0) AS revenue
FROM f GROUP BY 1, 2 ORDER BY 1, 2
