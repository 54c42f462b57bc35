-- The 100 busiest station pairs, ties at the boundary kept.
WITH c AS (SELECT start_station, end_station, count(*)::BIGINT AS journeys
           FROM (SELECT DISTINCT id, start_station, end_station FROM journey) GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (ORDER BY journeys DESC))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= 100 ORDER BY rank, start_station, end_station
