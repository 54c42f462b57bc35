-- Text values over their limit, trailing spaces not counted.
SELECT DISTINCT * FROM (
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column", length(rtrim(code))::INT AS length FROM transport_type WHERE length(rtrim(code)) > 3
UNION ALL
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'name' AS "column", length(rtrim(name))::INT AS length FROM transport_type WHERE length(rtrim(name)) > 32
UNION ALL
SELECT 'fare_zone' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column", length(rtrim(name))::INT AS length FROM fare_zone WHERE length(rtrim(name)) > 32
UNION ALL
SELECT 'department' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column", length(rtrim(name))::INT AS length FROM department WHERE length(rtrim(name)) > 32
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'name' AS "column", length(rtrim(name))::INT AS length FROM station WHERE length(rtrim(name)) > 64
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'town' AS "column", length(rtrim(town))::INT AS length FROM station WHERE length(rtrim(town)) > 32
UNION ALL
SELECT 'station' AS "table", CAST(id AS VARCHAR) AS row_key, 'type_code' AS "column", length(rtrim(type_code))::INT AS length FROM station WHERE length(rtrim(type_code)) > 3
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column", length(rtrim(code))::INT AS length FROM transit_line WHERE length(rtrim(code)) > 3
UNION ALL
SELECT 'transit_line' AS "table", CAST(code AS VARCHAR) AS row_key, 'type_code' AS "column", length(rtrim(type_code))::INT AS length FROM transit_line WHERE length(rtrim(type_code)) > 3
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'code' AS "column", length(rtrim(code))::INT AS length FROM offer WHERE length(rtrim(code)) > 5
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'name' AS "column", length(rtrim(name))::INT AS length FROM offer WHERE length(rtrim(name)) > 32
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'firstname' AS "column", length(rtrim(firstname))::INT AS length FROM traveler WHERE length(rtrim(firstname)) > 32
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'lastname' AS "column", length(rtrim(lastname))::INT AS length FROM traveler WHERE length(rtrim(lastname)) > 32
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'email' AS "column", length(rtrim(email))::INT AS length FROM traveler WHERE length(rtrim(email)) > 128
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'phone' AS "column", length(rtrim(phone))::INT AS length FROM traveler WHERE length(rtrim(phone)) > 10
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'town' AS "column", length(rtrim(town))::INT AS length FROM traveler WHERE length(rtrim(town)) > 32
UNION ALL
SELECT 'traveler' AS "table", CAST(id AS VARCHAR) AS row_key, 'zipcode' AS "column", length(rtrim(zipcode))::INT AS length FROM traveler WHERE length(rtrim(zipcode)) > 5
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'login' AS "column", length(rtrim(login))::INT AS length FROM contract WHERE length(rtrim(login)) > 8
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'service_name' AS "column", length(rtrim(service_name))::INT AS length FROM contract WHERE length(rtrim(service_name)) > 32
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'offer_code' AS "column", length(rtrim(offer_code))::INT AS length FROM subscription WHERE length(rtrim(offer_code)) > 5
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'status' AS "column", length(rtrim(status))::INT AS length FROM subscription WHERE length(rtrim(status)) > 32
)
