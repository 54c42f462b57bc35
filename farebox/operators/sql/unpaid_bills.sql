-- Bills explicitly marked unpaid.
SELECT t.lastname, t.firstname, b.id AS bill_number, b.amount AS bill_amount
FROM billing b JOIN traveler t ON t.id = b.traveler_id
WHERE b.is_paid = false ORDER BY lastname, firstname, bill_number
