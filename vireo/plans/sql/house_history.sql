-- Runs of equal attributes among each house's records, one record per day.
WITH r AS (
  SELECT id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS day, 1 AS is_sale, sale_id AS record_id,
         bedrooms, bathrooms, sqft_living, grade, yr_renovated FROM house_sales WHERE id IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE, 0, listing_id,
         bedrooms, bathrooms, sqft_living, grade, yr_renovated FROM house_listings WHERE id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY is_sale DESC, record_id DESC) = 1),
k AS (SELECT id, day,
             last_value(bedrooms IGNORE NULLS) OVER w AS bedrooms,
             last_value(CASE WHEN NOT isnan(bathrooms) THEN bathrooms END IGNORE NULLS) OVER w AS bathrooms,
             last_value(sqft_living IGNORE NULLS) OVER w AS sqft_living,
             last_value(grade IGNORE NULLS) OVER w AS grade,
             last_value(yr_renovated IGNORE NULLS) OVER w AS yr_renovated
      FROM c WINDOW w AS (PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT *, concat_ws('|', coalesce(bedrooms::VARCHAR, '-'), coalesce(bathrooms::VARCHAR, '-'), coalesce(sqft_living::VARCHAR, '-'),
                          coalesce(grade::VARCHAR, '-'), coalesce(yr_renovated::VARCHAR, '-')) AS state FROM k),
s AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY day) IS DISTINCT FROM state AS starts FROM t),
p AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY day) AS period FROM s)
SELECT id, min(day) AS valid_from, CAST(lead(min(day)) OVER (PARTITION BY id ORDER BY period) - 1 AS DATE) AS valid_to, count(*) AS n_records,
       any_value(bedrooms) AS bedrooms, any_value(bathrooms) AS bathrooms, any_value(sqft_living) AS sqft_living,
       any_value(grade) AS grade, any_value(yr_renovated) AS yr_renovated
FROM p GROUP BY id, period
