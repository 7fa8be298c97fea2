-- One row per house: features of its smallest sale_id, mean price.
WITH t AS ({training_rows})
SELECT id, min(sale_id) AS sale_id, avg(price) AS price, count(*) AS n_sales,
       arg_min(date, sale_id) AS date, arg_min(bedrooms, sale_id) AS bedrooms, arg_min(grade, sale_id) AS grade,
       arg_min(sqft_living, sale_id) AS sqft_living, arg_min(yr_renovated, sale_id) AS yr_renovated,
       arg_min(lat, sale_id) AS lat, arg_min(long, sale_id) AS long
FROM t GROUP BY id
