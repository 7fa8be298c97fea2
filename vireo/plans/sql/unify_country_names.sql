-- One name for the spellings of each country: the most frequent, then the first in code point order.
WITH t AS (SELECT "Country", trim("Country", E' \t\n\x0b\f\r') AS spelling, count(*) AS n_readings FROM city_readings GROUP BY 1, 2),
s AS (SELECT spelling, sum(n_readings) AS n FROM t GROUP BY 1),
f AS (SELECT lower(spelling) AS name, spelling AS standard_name FROM s
      QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY n DESC, spelling) = 1)
SELECT "Country", standard_name, n_readings FROM t JOIN f ON lower(t.spelling) = f.name
