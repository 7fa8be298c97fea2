-- Country-month statistics of clean readings with their row count.
WITH clean AS ({clean_readings})
SELECT "Country", "Month", count(*) AS n, avg("Temp") AS "TempMean", stddev_samp("Temp") AS "TempStd"
FROM clean GROUP BY "Country", "Month"
