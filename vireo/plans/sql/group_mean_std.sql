-- Mean and sample standard deviation of clean temperature by country and month.
WITH clean AS ({clean_readings})
SELECT "Country", "Month", avg("Temp") AS "TempMean", stddev_samp("Temp") AS "TempStd"
FROM clean GROUP BY "Country", "Month"
