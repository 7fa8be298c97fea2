-- The home country's readings, matched exactly.
SELECT * FROM city_readings WHERE "Country" = 'Tamaris'
