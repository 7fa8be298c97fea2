-- The ten hottest clean readings of each country.
WITH clean AS ({clean_readings}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "Country" ORDER BY "Temp" DESC, reading_id) AS INTEGER) AS rank FROM clean)
SELECT "Country", rank, reading_id, "City", "Date", "Temp" FROM r WHERE rank <= 10
