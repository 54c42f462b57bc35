-- (stops - 1) x minutes between stops, never below zero.
SELECT tt.name AS type, l.code AS line,
       greatest(0, (len(l.stops) - 1)::BIGINT * tt.avg_interval)::BIGINT AS minutes
FROM transit_line l JOIN transport_type tt ON tt.code = l.type_code
WHERE len(l.stops) > 0
ORDER BY type, line
