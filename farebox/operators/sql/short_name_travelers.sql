-- Travelers whose last name has at most four characters.
SELECT id, lastname, firstname FROM traveler WHERE length(lastname) <= 4 ORDER BY lastname, firstname, id
