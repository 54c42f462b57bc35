-- Stations per transport type, types without stations left out.
SELECT tt.name AS type, count(*)::BIGINT AS stations
FROM station s JOIN transport_type tt ON tt.code = s.type_code
GROUP BY tt.code, tt.name ORDER BY stations DESC, type
