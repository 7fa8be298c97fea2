-- Readings whose temperature is finite with magnitude strictly below 50.
SELECT * FROM city_readings
WHERE "Temp" IS NOT NULL AND NOT isnan("Temp") AND isfinite("Temp") AND abs("Temp") < 50
