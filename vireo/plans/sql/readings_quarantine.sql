-- The first cleaning rule each raw reading breaks.
SELECT reading_id, "Country",
  CASE WHEN "Temp" = -72.8 THEN 'missing_marker'
       WHEN "Temp" IS NULL OR isnan("Temp") OR NOT isfinite("Temp") OR abs("Temp") >= 50 THEN 'bad_temp'
       WHEN "Date" IS NULL THEN 'null_date'
       WHEN "Day" NOT BETWEEN 1 AND 31 THEN 'bad_day'
       WHEN "Month" NOT BETWEEN 1 AND 12 THEN 'bad_month'
       WHEN reading_id IS NULL OR "Country" IS NULL OR "City" IS NULL OR "Year" IS NULL
            OR "Month" IS NULL OR "Day" IS NULL OR recorded_at IS NULL THEN 'null_value'
  END AS reason
FROM city_readings
