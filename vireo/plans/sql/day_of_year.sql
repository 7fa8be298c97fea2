-- Day of year of each reading's date.
SELECT reading_id, CAST(dayofyear("Date") AS INTEGER) AS "DayOfYear" FROM city_readings
