-- Pending or Incomplete subscriptions dated a year or more before 2024-04-01.
SELECT s.id, t.lastname, t.firstname, o.name AS subscription, s.status
FROM subscription s JOIN traveler t ON t.id = s.traveler_id JOIN offer o ON o.code = s.offer_code
WHERE s.status IN ('Pending', 'Incomplete') AND s.date_subscribed <= DATE '2024-04-01' - INTERVAL 12 MONTH
ORDER BY lastname, firstname, subscription, id
