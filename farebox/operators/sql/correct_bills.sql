-- Per traveler and past month with a bill: what the stored bills differ from the month's price.
WITH b AS (SELECT traveler_id, year, month, count(*) AS bills, round(sum(amount)::DECIMAL(20,6), 2) AS billed
           FROM billing SEMI JOIN traveler ON traveler.id = billing.traveler_id
           WHERE month BETWEEN 1 AND 12 AND (year < 2024 OR (year = 2024 AND month < 4)) GROUP BY ALL),
j AS (SELECT traveler_id, year(start_time) AS year, month(start_time) AS month, count(DISTINCT id) AS n FROM journey GROUP BY ALL),
s AS (SELECT s.traveler_id, round(sum(o.price)::DECIMAL(20,6), 2)::DECIMAL(20,2) AS charge
      FROM subscription s JOIN offer o ON o.code = s.offer_code WHERE s.status = 'Registered' GROUP BY 1),
d AS (SELECT b.traveler_id, b.year, b.month, arg_max(dd.discount, (c.date_start, c.id)) AS discount
      FROM b JOIN contract c ON c.employee_id = b.traveler_id JOIN department dd ON dd.name = c.service_name
      WHERE c.date_start <= make_date(b.year, b.month, 1) AND (c.date_end IS NULL OR c.date_end >= make_date(b.year, b.month, 1))
      GROUP BY ALL),
p AS (SELECT b.*, round((coalesce(j.n, 0) * 10 + coalesce(s.charge, 0))::DECIMAL(20,2) * (100 - coalesce(d.discount, 0)) / 100, 2) AS due
      FROM b LEFT JOIN j USING (traveler_id, year, month) LEFT JOIN s USING (traveler_id)
      LEFT JOIN d USING (traveler_id, year, month))
SELECT traveler_id, year, month, bills, billed::DOUBLE AS billed, due::DOUBLE AS due, round(due - billed, 2)::DOUBLE AS correction
FROM p WHERE round(due - billed, 2) <> 0
