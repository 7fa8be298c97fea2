-- Runs of consecutive marked days per city.
WITH m AS (SELECT DISTINCT "Country", "City", "Date" FROM city_readings WHERE "Date" IS NOT NULL AND "Temp" = -72.8),
i AS (SELECT *, "Date" - CAST(row_number() OVER (PARTITION BY "Country", "City" ORDER BY "Date") AS INTEGER) AS island FROM m)
SELECT "Country", "City", min("Date") AS start_date, max("Date") AS end_date,
       CAST(max("Date") - min("Date") + 1 AS INTEGER) AS n_days
FROM i GROUP BY "Country", "City", island
