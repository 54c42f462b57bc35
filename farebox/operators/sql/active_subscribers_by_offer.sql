-- Travelers with a Registered subscription in force on the first of Jan, Feb, Mar 2024.
WITH d AS (SELECT unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01']) AS day)
SELECT s.offer_code, d.day, count(DISTINCT s.traveler_id)::BIGINT AS travelers
FROM subscription s JOIN offer o ON o.code = s.offer_code JOIN traveler t ON t.id = s.traveler_id, d
WHERE s.status = 'Registered' AND s.date_subscribed <= d.day
  AND d.day <= s.date_subscribed + to_months(o.duration_months)
GROUP BY 1, 2 ORDER BY 1, 2
