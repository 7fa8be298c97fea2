-- Per city: span of days, days present, clean days, gaps, marker days.
WITH clean AS ({clean_readings}),
d AS (SELECT "Country", "City", "Date" FROM city_readings WHERE "Date" IS NOT NULL GROUP BY ALL),
agg AS (
  SELECT "Country", "City", min("Date") AS first_date, max("Date") AS last_date, count(*) AS n_days
  FROM d GROUP BY ALL),
cl AS (SELECT "Country", "City", count(DISTINCT "Date") AS n_clean_days FROM clean GROUP BY ALL),
mk AS (SELECT "Country", "City", count(DISTINCT "Date") AS n_marker FROM city_readings
       WHERE "Date" IS NOT NULL AND "Temp" = -72.8 GROUP BY ALL)
SELECT a."Country", a."City", first_date, last_date, n_days, coalesce(n_clean_days, 0) AS n_clean_days,
       CAST((last_date - first_date + 1) - n_days AS BIGINT) AS gap_days, coalesce(n_marker, 0) AS n_marker
FROM agg a LEFT JOIN cl USING ("Country", "City") LEFT JOIN mk USING ("Country", "City")
