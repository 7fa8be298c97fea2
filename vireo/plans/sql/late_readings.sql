-- Readings that arrived more than a day after their day.
SELECT reading_id, "Country", "City", "Date", recorded_at,
       CAST(CAST(recorded_at AS DATE) - "Date" AS INTEGER) AS delay_days
FROM city_readings WHERE "Date" IS NOT NULL AND CAST(recorded_at AS DATE) - "Date" > 1
