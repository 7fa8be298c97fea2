-- Sample standard deviation of the home country's clean temperatures per month.
WITH clean AS ({clean_readings})
SELECT "Month", stddev_samp("Temp") AS "TempStd" FROM clean WHERE "Country" = 'Tamaris' GROUP BY "Month"
