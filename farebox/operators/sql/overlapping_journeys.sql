-- Pairs of one traveler's journeys whose spans overlap, touching ends included.
WITH j AS (SELECT DISTINCT id, traveler_id, start_time, end_time FROM journey WHERE end_time IS NOT NULL)
SELECT a.traveler_id, a.id AS id_a, b.id AS id_b
FROM j a JOIN j b ON a.traveler_id = b.traveler_id AND a.id < b.id
 AND a.start_time <= b.end_time AND a.end_time >= b.start_time
ORDER BY 1, 2, 3
