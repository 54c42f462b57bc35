-- Transport types with capacity between 50 and 300 inclusive.
SELECT name FROM transport_type WHERE capacity BETWEEN 50 AND 300 ORDER BY name
