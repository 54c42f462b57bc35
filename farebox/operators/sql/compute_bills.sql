-- The January 2024 bill of every traveler, nothing written.
WITH j AS (SELECT traveler_id, count(DISTINCT id) AS n FROM journey
           WHERE start_time >= TIMESTAMP '2024-01-01' AND start_time < TIMESTAMP '2024-02-01' GROUP BY 1),
s AS (SELECT s.traveler_id, round(sum(o.price)::DECIMAL(20,6), 2)::DECIMAL(20,2) AS charge
      FROM subscription s JOIN offer o ON o.code = s.offer_code WHERE s.status = 'Registered' GROUP BY 1),
d AS (SELECT traveler_id, discount FROM (
        SELECT c.employee_id AS traveler_id, dd.discount,
               row_number() OVER (PARTITION BY c.employee_id ORDER BY c.date_start DESC, c.id DESC) AS rn
        FROM contract c JOIN department dd ON dd.name = c.service_name
        WHERE c.date_start <= DATE '2024-01-01' AND (c.date_end IS NULL OR c.date_end >= DATE '2024-01-01'))
      WHERE rn = 1),
p AS (SELECT t.id AS traveler_id, (coalesce(j.n, 0) * 10)::DECIMAL(20,2) AS jc,
             coalesce(s.charge, 0)::DECIMAL(20,2) AS sc, d.discount
      FROM traveler t LEFT JOIN j ON j.traveler_id = t.id LEFT JOIN s ON s.traveler_id = t.id
      LEFT JOIN d ON d.traveler_id = t.id)
SELECT traveler_id, jc::DOUBLE AS journey_charge, sc::DOUBLE AS subscription_charge, discount,
       round((jc + sc) * (100 - coalesce(discount, 0)) / 100, 2)::DOUBLE AS amount
FROM p
