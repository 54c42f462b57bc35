WITH trips AS (
  SELECT DISTINCT j.id, j.traveler_id, a.zone_id AS za, b.zone_id AS zb
  FROM journey j LEFT JOIN station a ON a.id = j.start_station LEFT JOIN station b ON b.id = j.end_station
  WHERE j.start_time >= '2024-03-01' AND j.start_time < '2024-04-01' AND j.traveler_id IN (SELECT id FROM traveler)),
priced AS (
  SELECT id, traveler_id, za, zb, CASE
    WHEN za IS NULL OR zb IS NULL THEN 0
    WHEN (SELECT count(*) FROM fare_zone WHERE id BETWEEN least(za, zb) AND greatest(za, zb)) = abs(za - zb) + 1
    THEN (SELECT sum(price) FROM fare_zone WHERE id BETWEEN least(za, zb) AND greatest(za, zb)) END AS fare
  FROM trips),
totals AS (
  SELECT traveler_id, count(*) AS journeys, count(*) - count(fare) AS unpriced, coalesce(sum(fare), 0) AS fares
  FROM priced GROUP BY 1),
choices AS (
  SELECT traveler_id, NULL AS code, fares AS cost FROM totals
  UNION ALL
  SELECT p.traveler_id, o.code,
    o.price + coalesce(sum(fare) FILTER (WHERE NOT coalesce(least(za, zb) >= zone_from AND greatest(za, zb) <= zone_to, false)), 0)
  FROM priced p CROSS JOIN offer o GROUP BY p.traveler_id, o.code, o.price)
SELECT t.traveler_id, journeys, unpriced, fares, c.code, c.cost
FROM totals t JOIN (
  SELECT *, row_number() OVER (PARTITION BY traveler_id ORDER BY cost, code NULLS FIRST) AS place FROM choices WHERE cost IS NOT NULL) c
  ON c.traveler_id = t.traveler_id AND place = 1
