-- Readings received per arrival day and country.
WITH clean AS (SELECT reading_id, TRUE AS ok FROM ({clean_readings}))
SELECT CAST(recorded_at AS DATE) AS arrival_day, "Country", count(*) AS n_readings,
       count(*) FILTER (WHERE "Date" IS NOT NULL AND CAST(recorded_at AS DATE) - "Date" > 1) AS n_late,
       count(clean.ok) AS n_clean
FROM city_readings LEFT JOIN clean USING (reading_id)
GROUP BY ALL
