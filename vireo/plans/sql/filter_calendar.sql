-- Readings without a present, out-of-range day of year, day or month.
SELECT *, CAST(dayofyear("Date") AS INTEGER) AS "DayOfYear" FROM city_readings
WHERE NOT coalesce(dayofyear("Date") NOT BETWEEN 1 AND 366
               OR "Day" NOT BETWEEN 1 AND 31 OR "Month" NOT BETWEEN 1 AND 12, false)
