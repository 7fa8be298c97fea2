-- Country by month matrix of mean clean temperature.
WITH clean AS ({clean_readings}),
g AS (SELECT "Country", "Month", avg("Temp") AS m FROM clean GROUP BY "Country", "Month")
SELECT "Country",
  max(m) FILTER (WHERE "Month" = 1) AS "1", max(m) FILTER (WHERE "Month" = 2) AS "2",
  max(m) FILTER (WHERE "Month" = 3) AS "3", max(m) FILTER (WHERE "Month" = 4) AS "4",
  max(m) FILTER (WHERE "Month" = 5) AS "5", max(m) FILTER (WHERE "Month" = 6) AS "6",
  max(m) FILTER (WHERE "Month" = 7) AS "7", max(m) FILTER (WHERE "Month" = 8) AS "8",
  max(m) FILTER (WHERE "Month" = 9) AS "9", max(m) FILTER (WHERE "Month" = 10) AS "10",
  max(m) FILTER (WHERE "Month" = 11) AS "11", max(m) FILTER (WHERE "Month" = 12) AS "12"
FROM g GROUP BY "Country"
