-- The least-squares slope of each city's annual means over years with all twelve months.
WITH m AS (SELECT "Country", "City", "Year", "Month", avg("Temp") AS t FROM ({clean_readings}) GROUP BY ALL),
y AS (SELECT "Country", "City", "Year", CASE WHEN count(*) = 12 THEN avg(t) END AS t FROM m GROUP BY ALL)
SELECT "Country", "City", CAST(count(t) AS INTEGER) AS n_years,
       CASE WHEN count(t) >= 2 THEN regr_slope(t, "Year"::DOUBLE) END AS trend FROM y GROUP BY ALL
