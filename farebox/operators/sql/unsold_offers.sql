-- Offers that no subscription refers to.
SELECT o.code, o.name AS offer FROM offer o
WHERE NOT EXISTS (SELECT 1 FROM subscription s WHERE s.offer_code = o.code)
ORDER BY offer, code
