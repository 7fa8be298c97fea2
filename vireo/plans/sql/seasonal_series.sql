-- The home country's clean points by day of year, labelled by year.
WITH clean AS ({clean_readings})
SELECT reading_id, CAST("Year" AS VARCHAR) AS "Year", "DayOfYear", "Temp" FROM clean WHERE "Country" = 'Tamaris'
