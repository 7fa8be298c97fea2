-- Exact-size seeded 75/25 split of the clean readings.
WITH clean AS ({clean_readings}),
r AS (SELECT reading_id, row_number() OVER (ORDER BY md5('42:' || CAST(reading_id AS VARCHAR)), reading_id) AS rn,
             count(*) OVER () AS n FROM clean)
SELECT reading_id, CASE WHEN rn <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS side FROM r
