-- Clean temperature per city and month across years.
WITH clean AS ({clean_readings})
SELECT "Country", "City", "Month", count(*) AS n, avg("Temp") AS temp_mean, stddev_samp("Temp") AS temp_std,
       min("Temp") AS temp_min, max("Temp") AS temp_max
FROM clean GROUP BY "Country", "City", "Month"
