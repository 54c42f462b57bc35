-- Rows breaking a row rule; a NULL test passes.
SELECT DISTINCT * FROM (
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'capacity_positive' AS rule FROM transport_type WHERE NOT coalesce(capacity > 0, true)
UNION ALL
SELECT 'transport_type' AS "table", CAST(code AS VARCHAR) AS row_key, 'interval_positive' AS rule FROM transport_type WHERE NOT coalesce(avg_interval > 0, true)
UNION ALL
SELECT 'fare_zone' AS "table", CAST(id AS VARCHAR) AS row_key, 'zone_price_positive' AS rule FROM fare_zone WHERE NOT coalesce(price > 0, true)
UNION ALL
SELECT 'department' AS "table", CAST(id AS VARCHAR) AS row_key, 'discount_range' AS rule FROM department WHERE NOT coalesce(discount BETWEEN 0 AND 100, true)
UNION ALL
SELECT 'contract' AS "table", CAST(id AS VARCHAR) AS row_key, 'end_after_start' AS rule FROM contract WHERE NOT coalesce(date_end IS NULL OR date_end > date_start, true)
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'journey_order' AS rule FROM journey WHERE NOT coalesce(end_time > start_time, true)
UNION ALL
SELECT 'journey' AS "table", CAST(id AS VARCHAR) AS row_key, 'journey_max_24h' AS rule FROM journey WHERE NOT coalesce(end_time - start_time <= INTERVAL 24 HOUR, true)
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'offer_price_positive' AS rule FROM offer WHERE NOT coalesce(price > 0, true)
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'offer_months_positive' AS rule FROM offer WHERE NOT coalesce(duration_months > 0, true)
UNION ALL
SELECT 'offer' AS "table", CAST(code AS VARCHAR) AS row_key, 'offer_zone_order' AS rule FROM offer WHERE NOT coalesce(zone_to >= zone_from, true)
UNION ALL
SELECT 'subscription' AS "table", CAST(id AS VARCHAR) AS row_key, 'status_valid' AS rule FROM subscription WHERE NOT coalesce(status IN ('Registered', 'Pending', 'Incomplete'), true)
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'bill_month' AS rule FROM billing WHERE NOT coalesce(month BETWEEN 1 AND 12, true)
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'bill_amount' AS rule FROM billing WHERE NOT coalesce(amount >= 0, true)
UNION ALL
SELECT 'billing' AS "table", CAST(id AS VARCHAR) AS row_key, 'bill_discount' AS rule FROM billing WHERE NOT coalesce(discount_applied BETWEEN 0 AND 100, true)
)
