-- Journeys entering each station per clock hour.
SELECT start_station, date_trunc('hour', start_time) AS hour, count(*)::BIGINT AS entries
FROM (SELECT DISTINCT id, start_station, start_time FROM journey) GROUP BY 1, 2 ORDER BY 1, 2
