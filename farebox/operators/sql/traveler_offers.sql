-- Distinct (name, offer) pairs, any status; namesakes merge.
SELECT concat_ws(' ', lastname, firstname) AS "user", offer FROM (
  SELECT DISTINCT t.lastname, t.firstname, o.name AS offer
  FROM subscription s JOIN traveler t ON t.id = s.traveler_id JOIN offer o ON o.code = s.offer_code)
ORDER BY 1, 2
