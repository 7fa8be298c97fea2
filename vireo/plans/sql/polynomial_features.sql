-- Day of year of each clean reading in powers 0 to 10.
WITH clean AS ({clean_readings}), x AS (SELECT reading_id, CAST("DayOfYear" AS DOUBLE) AS x FROM clean)
SELECT reading_id, 1.0::DOUBLE AS p0, x AS p1, x*x AS p2, x*x*x AS p3, x*x*x*x AS p4, x*x*x*x*x AS p5,
       x*x*x*x*x*x AS p6, x*x*x*x*x*x*x AS p7, x*x*x*x*x*x*x*x AS p8, x*x*x*x*x*x*x*x*x AS p9,
       x*x*x*x*x*x*x*x*x*x AS p10
FROM x
