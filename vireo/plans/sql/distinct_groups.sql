-- Countries of the clean readings in order of first appearance.
WITH clean AS ({clean_readings}),
f AS (SELECT "Country", min(reading_id) AS first_reading_id FROM clean GROUP BY "Country")
SELECT "Country", first_reading_id,
       CAST(row_number() OVER (ORDER BY first_reading_id, "Country") AS INTEGER) AS ordinal
FROM f
