-- Key values held by more than one row.
SELECT 'transport_type' AS "table", 'transport_type.code' AS key_name, concat_ws('|', CAST(code AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM transport_type WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'transport_type' AS "table", 'transport_type.name' AS key_name, concat_ws('|', CAST(name AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM transport_type WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'fare_zone' AS "table", 'fare_zone.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM fare_zone WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'fare_zone' AS "table", 'fare_zone.name' AS key_name, concat_ws('|', CAST(name AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM fare_zone WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'department' AS "table", 'department.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM department WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'department' AS "table", 'department.name' AS key_name, concat_ws('|', CAST(name AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM department WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'station' AS "table", 'station.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM station WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'transit_line' AS "table", 'transit_line.code' AS key_name, concat_ws('|', CAST(code AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM transit_line WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'transit_line' AS "table", 'line_stop.station' AS key_name, concat_ws('|', CAST(code AS VARCHAR), CAST(station_id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM (SELECT code, st.station_id AS station_id, st.position AS position FROM (SELECT code, unnest(stops) AS st FROM transit_line)) WHERE code IS NOT NULL AND station_id IS NOT NULL GROUP BY code, station_id HAVING count(*) > 1
UNION ALL
SELECT 'transit_line' AS "table", 'line_stop.position' AS key_name, concat_ws('|', CAST(code AS VARCHAR), CAST(position AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM (SELECT code, st.station_id AS station_id, st.position AS position FROM (SELECT code, unnest(stops) AS st FROM transit_line)) WHERE code IS NOT NULL AND position IS NOT NULL GROUP BY code, position HAVING count(*) > 1
UNION ALL
SELECT 'offer' AS "table", 'offer.code' AS key_name, concat_ws('|', CAST(code AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM offer WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'traveler' AS "table", 'traveler.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM traveler WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'traveler' AS "table", 'traveler.email' AS key_name, concat_ws('|', CAST(email AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM traveler WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'contract' AS "table", 'employee.login' AS key_name, concat_ws('|', CAST(login AS VARCHAR)) AS key_value, count(DISTINCT employee_id)::BIGINT AS rows FROM contract WHERE login IS NOT NULL GROUP BY login HAVING count(DISTINCT employee_id) > 1
UNION ALL
SELECT 'contract' AS "table", 'contract.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM contract WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'subscription' AS "table", 'subscription.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM subscription WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'journey' AS "table", 'journey.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM journey WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'billing' AS "table", 'billing.id' AS key_name, concat_ws('|', CAST(id AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM billing WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'billing' AS "table", 'billing.month' AS key_name, concat_ws('|', CAST(traveler_id AS VARCHAR), CAST(month AS VARCHAR), CAST(year AS VARCHAR)) AS key_value, count(*)::BIGINT AS rows FROM billing WHERE traveler_id IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL GROUP BY traveler_id, month, year HAVING count(*) > 1
