-- Stations whose town is Villejuif in any letter case.
SELECT id, name AS station FROM station WHERE lower(town) = lower('Villejuif') ORDER BY station, id
