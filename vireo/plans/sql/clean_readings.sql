-- Plausible, complete readings with their day of year.
SELECT reading_id, "Country", "City", "Date", "Year", "Month", "Day", "Temp", recorded_at,
       CAST(dayofyear("Date") AS INTEGER) AS "DayOfYear"
FROM city_readings
WHERE "Temp" IS NOT NULL AND NOT isnan("Temp") AND isfinite("Temp") AND abs("Temp") < 50
  AND "Date" IS NOT NULL AND "Day" BETWEEN 1 AND 31 AND "Month" BETWEEN 1 AND 12
  AND reading_id IS NOT NULL AND "Country" IS NOT NULL AND "City" IS NOT NULL
  AND "Year" IS NOT NULL AND recorded_at IS NOT NULL
