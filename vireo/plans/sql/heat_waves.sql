-- Runs of three or more days above the temperature that 90 % of a city's days do not exceed.
WITH d AS (SELECT * FROM ({daily_temperatures})),
l AS (SELECT a."Country", a."City", min(a."Temp") AS hot_limit
      FROM (SELECT *, count(*) OVER (PARTITION BY "Country", "City" ORDER BY "Temp") AS below,
                   count(*) OVER (PARTITION BY "Country", "City") AS n FROM d) a
      WHERE below * 10 >= n * 9 GROUP BY 1, 2),
h AS (SELECT d.*, hot_limit, "Date" - CAST(row_number() OVER (PARTITION BY d."Country", d."City" ORDER BY "Date") AS INTEGER) AS run
      FROM d JOIN l USING ("Country", "City") WHERE "Temp" > hot_limit)
SELECT "Country", "City", min("Date") AS start_date, max("Date") AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max("Temp") AS peak_temp, hot_limit
FROM h GROUP BY "Country", "City", run, hot_limit HAVING count(*) >= 3
