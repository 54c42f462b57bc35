-- Each distinct journey with the lowest subscription that covers its day and zones, and the fare due without one.
WITH j AS (SELECT DISTINCT id, traveler_id, start_time::DATE AS day, start_station, end_station FROM journey),
z AS (SELECT j.id, j.traveler_id, j.day, a.id IS NOT NULL AND b.id IS NOT NULL AS known,
             least(a.zone_id, b.zone_id) AS lo, greatest(a.zone_id, b.zone_id) AS hi
      FROM j LEFT JOIN station a ON a.id = j.start_station LEFT JOIN station b ON b.id = j.end_station),
c AS (SELECT z.id, min(s.id) AS subscription_id
      FROM z JOIN traveler t ON t.id = z.traveler_id
      JOIN subscription s ON s.traveler_id = z.traveler_id AND s.status = 'Registered'
      JOIN offer o ON o.code = s.offer_code AND o.zone_from <= z.lo AND z.hi <= o.zone_to
      WHERE z.known AND z.day BETWEEN s.date_subscribed AND s.date_subscribed + to_months(o.duration_months)
      GROUP BY z.id)
SELECT z.id, c.subscription_id,
       CASE WHEN c.subscription_id IS NOT NULL OR NOT z.known THEN 0.0
            WHEN (SELECT count(*) FROM fare_zone f WHERE f.id BETWEEN z.lo AND z.hi) = z.hi - z.lo + 1
            THEN (SELECT sum(price) FROM fare_zone f WHERE f.id BETWEEN z.lo AND z.hi)
       END AS fare_due
FROM z LEFT JOIN c ON c.id = z.id
