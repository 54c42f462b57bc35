-- Journeys and stored bills per traveler and month.
WITH j AS (SELECT traveler_id, year(start_time)::INT AS year, month(start_time)::INT AS month, count(DISTINCT id) AS journeys
           FROM journey GROUP BY 1, 2, 3),
b AS (SELECT traveler_id, year, month, count(*) AS bills, sum(amount) AS billed,
             count(*) FILTER (WHERE is_paid = false) AS unpaid FROM billing GROUP BY 1, 2, 3)
SELECT coalesce(j.traveler_id, b.traveler_id) AS traveler_id, coalesce(j.year, b.year) AS year,
       coalesce(j.month, b.month) AS month, coalesce(j.journeys, 0)::BIGINT AS journeys,
       coalesce(b.bills, 0)::BIGINT AS bills, b.billed, coalesce(b.unpaid, 0)::BIGINT AS unpaid
FROM j FULL JOIN b ON j.traveler_id = b.traveler_id AND j.year = b.year AND j.month = b.month
WHERE coalesce(j.traveler_id, b.traveler_id) IN (SELECT id FROM traveler)
ORDER BY 1, 2, 3
