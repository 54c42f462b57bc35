-- Subscriptions and contracts of every traveler with their length in days.
SELECT * FROM (
  SELECT s.traveler_id, 'sub' AS type, s.id AS item_id, o.name, s.date_subscribed AS start_date,
         datediff('day', s.date_subscribed, (s.date_subscribed + to_months(o.duration_months))::DATE)::INT AS duration_days
  FROM subscription s JOIN offer o ON o.code = s.offer_code
  UNION ALL
  SELECT c.employee_id, 'ctr', c.id, c.service_name, c.date_start,
         datediff('day', c.date_start, c.date_end)::INT
  FROM contract c) h
WHERE h.traveler_id IN (SELECT id FROM traveler)
ORDER BY traveler_id, start_date, type, item_id
