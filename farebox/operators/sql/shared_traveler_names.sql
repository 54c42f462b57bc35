-- Names held by two or more travelers.
SELECT lastname, firstname, count(DISTINCT id)::BIGINT AS travelers FROM traveler
GROUP BY lastname, firstname HAVING count(DISTINCT id) >= 2
