-- Per start month: rows, distinct journeys and rule breaks.
WITH raw AS (SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, count(*)::BIGINT AS rows
             FROM journey GROUP BY 1, 2),
j AS (SELECT DISTINCT * FROM journey),
f AS (SELECT year(j.start_time)::INT AS year, month(j.start_time)::INT AS month,
             j.end_time IS NULL AS missing_end,
             coalesce(j.end_time <= j.start_time, false) AS bad_order,
             coalesce(j.end_time - j.start_time > INTERVAL 24 HOUR, false) AS too_long,
             t.id IS NULL AS unknown_traveler,
             a.id IS NULL OR b.id IS NULL AS unknown_station
      FROM j LEFT JOIN traveler t ON t.id = j.traveler_id
      LEFT JOIN station a ON a.id = j.start_station LEFT JOIN station b ON b.id = j.end_station)
SELECT raw.year, raw.month, raw.rows, count(*)::BIGINT AS journeys,
       count(*) FILTER (WHERE missing_end)::BIGINT AS missing_end,
       count(*) FILTER (WHERE bad_order)::BIGINT AS bad_order,
       count(*) FILTER (WHERE too_long)::BIGINT AS too_long,
       count(*) FILTER (WHERE unknown_traveler)::BIGINT AS unknown_traveler,
       count(*) FILTER (WHERE unknown_station)::BIGINT AS unknown_station
FROM raw JOIN f USING (year, month) GROUP BY raw.year, raw.month, raw.rows ORDER BY 1, 2
