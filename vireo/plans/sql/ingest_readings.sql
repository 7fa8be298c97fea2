-- The raw readings, unchanged.
SELECT * FROM city_readings
