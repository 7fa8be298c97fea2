-- First arrival of each city-day, plus every undated reading.
SELECT reading_id, "Country", "City", "Date", "Temp", recorded_at FROM city_readings
WHERE "Date" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Country", "City", "Date" ORDER BY reading_id) = 1
UNION ALL
SELECT reading_id, "Country", "City", "Date", "Temp", recorded_at FROM city_readings WHERE "Date" IS NULL
