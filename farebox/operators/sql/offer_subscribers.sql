-- Distinct subscriber names per offer, any status.
SELECT DISTINCT s.offer_code, concat_ws(' ', t.lastname, t.firstname) AS subscriber
FROM subscription s JOIN traveler t ON t.id = s.traveler_id JOIN offer o ON o.code = s.offer_code
ORDER BY offer_code, subscriber
