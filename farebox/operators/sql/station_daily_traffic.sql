-- Average daily exits per station, grouped by (type, name, active days).
WITH j AS (SELECT DISTINCT id, start_time, end_station FROM journey),
p AS (SELECT end_station AS id, count(*) AS n, count(DISTINCT start_time::DATE) AS days FROM j GROUP BY 1),
g AS (SELECT s.type_code AS type, s.name AS station, p.days AS active_days, sum(p.n) AS n
      FROM station s LEFT JOIN p ON p.id = s.id GROUP BY 1, 2, 3)
SELECT type, station, active_days::BIGINT AS active_days,
       CASE WHEN active_days > 0 THEN ((n * 100) // active_days)::DECIMAL(38,0) / 100 END::DECIMAL(38,2) AS entries
FROM g ORDER BY type, station, active_days
