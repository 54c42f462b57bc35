-- Values pointing at a missing row.
SELECT DISTINCT * FROM (
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'zone_id' AS "column", CAST(zone_id AS VARCHAR) AS value FROM station WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM fare_zone WHERE id IS NOT NULL)
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'type_code' AS "column", CAST(type_code AS VARCHAR) AS value FROM station WHERE type_code IS NOT NULL AND type_code NOT IN (SELECT code FROM transport_type WHERE code IS NOT NULL)
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'type_code' AS "column", CAST(type_code AS VARCHAR) AS value FROM transit_line WHERE type_code IS NOT NULL AND type_code NOT IN (SELECT code FROM transport_type WHERE code IS NOT NULL)
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'stops.station_id' AS "column", CAST(st.station_id AS VARCHAR) AS value FROM (SELECT code, unnest(stops) AS st FROM transit_line) WHERE st.station_id IS NOT NULL AND st.station_id NOT IN (SELECT id FROM station WHERE id IS NOT NULL)
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'zone_from' AS "column", CAST(zone_from AS VARCHAR) AS value FROM offer WHERE zone_from IS NOT NULL AND zone_from NOT IN (SELECT id FROM fare_zone WHERE id IS NOT NULL)
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'zone_to' AS "column", CAST(zone_to AS VARCHAR) AS value FROM offer WHERE zone_to IS NOT NULL AND zone_to NOT IN (SELECT id FROM fare_zone WHERE id IS NOT NULL)
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'employee_id' AS "column", CAST(employee_id AS VARCHAR) AS value FROM contract WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM traveler WHERE id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column", CAST(traveler_id AS VARCHAR) AS value FROM subscription WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT id FROM traveler WHERE id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'offer_code' AS "column", CAST(offer_code AS VARCHAR) AS value FROM subscription WHERE offer_code IS NOT NULL AND offer_code NOT IN (SELECT code FROM offer WHERE code IS NOT NULL)
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column", CAST(traveler_id AS VARCHAR) AS value FROM journey WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT id FROM traveler WHERE id IS NOT NULL)
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'start_station' AS "column", CAST(start_station AS VARCHAR) AS value FROM journey WHERE start_station IS NOT NULL AND start_station NOT IN (SELECT id FROM station WHERE id IS NOT NULL)
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'end_station' AS "column", CAST(end_station AS VARCHAR) AS value FROM journey WHERE end_station IS NOT NULL AND end_station NOT IN (SELECT id FROM station WHERE id IS NOT NULL)
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column", CAST(traveler_id AS VARCHAR) AS value FROM billing WHERE traveler_id IS NOT NULL AND traveler_id NOT IN (SELECT id FROM traveler WHERE id IS NOT NULL)
)
