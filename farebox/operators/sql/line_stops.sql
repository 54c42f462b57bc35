-- Stop station names of every line in position order.
WITH e AS (SELECT l.code AS line_code, unnest(l.stops) AS st FROM transit_line l)
SELECT e.line_code, e.st.position AS position, e.st.station_id AS station_id, s.name AS station
FROM e JOIN station s ON s.id = e.st.station_id
ORDER BY line_code, position
