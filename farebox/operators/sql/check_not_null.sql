-- Every NULL in a required column.
SELECT DISTINCT * FROM (
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column" FROM transport_type WHERE code IS NULL
UNION ALL
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'name' AS "column" FROM transport_type WHERE name IS NULL
UNION ALL
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'capacity' AS "column" FROM transport_type WHERE capacity IS NULL
UNION ALL
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'avg_interval' AS "column" FROM transport_type WHERE avg_interval IS NULL
UNION ALL
SELECT 'fare_zone' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM fare_zone WHERE id IS NULL
UNION ALL
SELECT 'fare_zone' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column" FROM fare_zone WHERE name IS NULL
UNION ALL
SELECT 'fare_zone' AS "table", CAST(id AS VARCHAR) AS row_key, 'price' AS "column" FROM fare_zone WHERE price IS NULL
UNION ALL
SELECT 'department' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM department WHERE id IS NULL
UNION ALL
SELECT 'department' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column" FROM department WHERE name IS NULL
UNION ALL
SELECT 'department' AS "table", CAST(id AS VARCHAR) AS row_key, 'discount' AS "column" FROM department WHERE discount IS NULL
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM station WHERE id IS NULL
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column" FROM station WHERE name IS NULL
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'town' AS "column" FROM station WHERE town IS NULL
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'zone_id' AS "column" FROM station WHERE zone_id IS NULL
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'type_code' AS "column" FROM station WHERE type_code IS NULL
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column" FROM transit_line WHERE code IS NULL
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'type_code' AS "column" FROM transit_line WHERE type_code IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column" FROM offer WHERE code IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'name' AS "column" FROM offer WHERE name IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'price' AS "column" FROM offer WHERE price IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'duration_months' AS "column" FROM offer WHERE duration_months IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'zone_from' AS "column" FROM offer WHERE zone_from IS NULL
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'zone_to' AS "column" FROM offer WHERE zone_to IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM traveler WHERE id IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'firstname' AS "column" FROM traveler WHERE firstname IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'lastname' AS "column" FROM traveler WHERE lastname IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'email' AS "column" FROM traveler WHERE email IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'phone' AS "column" FROM traveler WHERE phone IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'address' AS "column" FROM traveler WHERE address IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'town' AS "column" FROM traveler WHERE town IS NULL
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'zipcode' AS "column" FROM traveler WHERE zipcode IS NULL
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM contract WHERE id IS NULL
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'employee_id' AS "column" FROM contract WHERE employee_id IS NULL
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'login' AS "column" FROM contract WHERE login IS NULL
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'service_name' AS "column" FROM contract WHERE service_name IS NULL
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'date_start' AS "column" FROM contract WHERE date_start IS NULL
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM subscription WHERE id IS NULL
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column" FROM subscription WHERE traveler_id IS NULL
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'offer_code' AS "column" FROM subscription WHERE offer_code IS NULL
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'date_subscribed' AS "column" FROM subscription WHERE date_subscribed IS NULL
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'status' AS "column" FROM subscription WHERE status IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM journey WHERE id IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column" FROM journey WHERE traveler_id IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'start_time' AS "column" FROM journey WHERE start_time IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'end_time' AS "column" FROM journey WHERE end_time IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'start_station' AS "column" FROM journey WHERE start_station IS NULL
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'end_station' AS "column" FROM journey WHERE end_station IS NULL
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'id' AS "column" FROM billing WHERE id IS NULL
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'traveler_id' AS "column" FROM billing WHERE traveler_id IS NULL
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'month' AS "column" FROM billing WHERE month IS NULL
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'year' AS "column" FROM billing WHERE year IS NULL
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'amount' AS "column" FROM billing WHERE amount IS NULL
UNION ALL
SELECT 'change_request' AS "table", CAST(seq AS VARCHAR) AS row_key, 'seq' AS "column" FROM change_request WHERE seq IS NULL
UNION ALL
SELECT 'change_request' AS "table", CAST(seq AS VARCHAR) AS row_key, 'ts' AS "column" FROM change_request WHERE ts IS NULL
UNION ALL
SELECT 'change_request' AS "table", CAST(seq AS VARCHAR) AS row_key, 'kind' AS "column" FROM change_request WHERE kind IS NULL
)
