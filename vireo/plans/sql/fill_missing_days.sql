-- Every day of a city's series; days without a reading on the line between their neighbours.
WITH d AS (SELECT * FROM ({daily_temperatures})),
spans AS (SELECT "Country", "City", unnest(generate_series(min("Date")::TIMESTAMP, max("Date")::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY 1, 2),
n AS (SELECT s."Country", s."City", s.day, d."Temp",
             last_value(d."Date" IGNORE NULLS) OVER p AS d0, last_value(d."Temp" IGNORE NULLS) OVER p AS t0,
             first_value(d."Date" IGNORE NULLS) OVER f AS d1, first_value(d."Temp" IGNORE NULLS) OVER f AS t1
      FROM spans s LEFT JOIN d ON s."Country" = d."Country" AND s."City" = d."City" AND s.day = d."Date"
      WINDOW p AS (PARTITION BY s."Country", s."City" ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             f AS (PARTITION BY s."Country", s."City" ORDER BY s.day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT "Country", "City", day AS "Date", coalesce("Temp", t0 + (t1 - t0) * (day - d0) / (d1 - d0)) AS "Temp", "Temp" IS NULL AS filled FROM n
