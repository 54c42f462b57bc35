WITH subs AS (
  SELECT s.traveler_id, sum(o.price) AS subscriptions
  FROM subscription s JOIN offer o ON o.code = s.offer_code
  WHERE s.status = 'Registered' AND s.date_subscribed <= DATE '2024-04-01'
    AND s.date_subscribed + to_months(o.duration_months) >= DATE '2024-04-01'
  GROUP BY 1),
trips AS (
  SELECT traveler_id, count(DISTINCT id) / 3.0 AS journeys FROM journey
  WHERE start_time >= '2024-01-01' AND start_time < '2024-04-01' GROUP BY 1),
discounts AS (
  SELECT c.employee_id AS traveler_id, arg_max(d.discount, (c.date_start, c.id)) AS discount
  FROM contract c JOIN department d ON d.name = c.service_name
  WHERE c.date_start <= DATE '2024-04-01' AND (c.date_end IS NULL OR c.date_end >= DATE '2024-04-01')
  GROUP BY 1)
SELECT t.id, coalesce(subscriptions, 0), coalesce(journeys, 0), discount,
       (coalesce(subscriptions, 0) + 10 * coalesce(journeys, 0)) * (1 - coalesce(discount, 0) / 100.0)
FROM (SELECT DISTINCT id FROM traveler) t
LEFT JOIN subs ON subs.traveler_id = t.id
LEFT JOIN trips ON trips.traveler_id = t.id
LEFT JOIN discounts ON discounts.traveler_id = t.id
