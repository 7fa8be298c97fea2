-- The last clean reading to arrive for every city and day, under the country's standard name.
SELECT u.standard_name AS "Country", "City", "Date", arg_max("Temp", (recorded_at, reading_id)) AS "Temp"
FROM ({clean_readings}) r JOIN ({unify_country_names}) u ON r."Country" = u."Country" GROUP BY 1, 2, 3
