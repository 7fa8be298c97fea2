-- Each clean reading's departure from its country-month mean.
WITH clean AS ({clean_readings}),
g AS (SELECT "Country", "Month", avg("Temp") AS mu, stddev_samp("Temp") AS sd FROM clean GROUP BY ALL)
SELECT c.reading_id, c."Country", c."Month", c."Temp", c."Temp" - g.mu AS anomaly,
       CASE WHEN g.sd <> 0 THEN (c."Temp" - g.mu) / g.sd END AS z
FROM clean c JOIN g USING ("Country", "Month")
