-- City-days reported more than once.
SELECT "Country", "City", "Date", count(*) AS n_copies, min(reading_id) AS first_reading_id,
       max(reading_id) AS last_reading_id,
       (count("Temp") = 0 OR (count("Temp") = count(*) AND count(DISTINCT "Temp") = 1)) AS same_temp,
       CAST(date_diff('second', min(recorded_at), max(recorded_at)) AS BIGINT) AS span_seconds
FROM city_readings WHERE "Date" IS NOT NULL
GROUP BY "Country", "City", "Date" HAVING count(*) > 1
