-- Every cut of a city's monthly differences from its country is tried; the one with the least squared error stays.
WITH d AS (SELECT * FROM ({daily_temperatures})),
a AS (SELECT *, "Temp" - avg("Temp") OVER (PARTITION BY "Country", "City", month("Date")) AS anomaly FROM d),
f AS (SELECT *, anomaly - coalesce((sum(anomaly) OVER c - anomaly) / nullif(count(*) OVER c - 1, 0), 0) AS difference
      FROM a WINDOW c AS (PARTITION BY "Country", "Date")),
m AS (SELECT "Country", "City", date_trunc('month', "Date")::DATE AS month, avg(difference) AS x FROM f GROUP BY ALL),
cuts AS (SELECT k."Country", k."City", k.month, count(*) FILTER (m.month < k.month) AS n0, count(*) FILTER (m.month >= k.month) AS n1,
                var_pop(m.x) FILTER (m.month < k.month) AS v0, var_pop(m.x) FILTER (m.month >= k.month) AS v1,
                avg(m.x) FILTER (m.month >= k.month) - avg(m.x) FILTER (m.month < k.month) AS shift
         FROM m k JOIN m USING ("Country", "City") GROUP BY ALL HAVING n0 >= 12 AND n1 >= 12 AND max(m.x) - min(m.x) > 1e-9),
e AS (SELECT *, n0 * v0 + n1 * v1 AS rest FROM cuts),
b AS (SELECT * FROM e QUALIFY rest <= min(rest) OVER (PARTITION BY "Country", "City") * (1 + 1e-9))
SELECT n."Country", n."City", CAST(n.n AS INTEGER) AS n_months, b.month AS break_month, b.shift
FROM (SELECT "Country", "City", count(*) AS n FROM m GROUP BY ALL) n
LEFT JOIN (SELECT "Country", "City", min(month) AS month, arg_min(shift, month) AS shift FROM b GROUP BY ALL) b USING ("Country", "City")
