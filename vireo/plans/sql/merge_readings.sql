-- One row per city-day: the latest arrival, ties by larger reading_id.
SELECT "Country", "City", "Date", reading_id, "Temp", recorded_at FROM city_readings
WHERE "Date" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "Country", "City", "Date" ORDER BY recorded_at DESC, reading_id DESC) = 1
