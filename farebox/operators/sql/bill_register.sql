-- Every stored bill with the holder's name.
SELECT t.lastname, t.firstname, b.id AS bill_number, b.amount AS bill_amount
FROM billing b JOIN traveler t ON t.id = b.traveler_id ORDER BY bill_number
