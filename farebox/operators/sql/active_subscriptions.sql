-- Offer codes of Registered subscriptions in force on 2024-03-01.
SELECT DISTINCT s.traveler_id, s.offer_code
FROM subscription s JOIN offer o ON o.code = s.offer_code JOIN traveler t ON t.id = s.traveler_id
WHERE s.status = 'Registered' AND s.date_subscribed <= DATE '2024-03-01'
  AND DATE '2024-03-01' <= s.date_subscribed + to_months(o.duration_months)
ORDER BY traveler_id, offer_code
