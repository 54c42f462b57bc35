-- Pending subscriptions with the holder's name.
SELECT s.id, t.lastname, t.firstname, s.date_subscribed
FROM subscription s JOIN traveler t ON t.id = s.traveler_id
WHERE s.status = 'Pending' ORDER BY s.date_subscribed, s.id
