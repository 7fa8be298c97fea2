-- Per postal area and sale year: price count, mean, spread and price per area.
SELECT zipcode, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS n_sales, avg(price) AS price_mean,
       stddev_samp(price) AS price_std,
       avg(CASE WHEN sqft_living > 0 THEN price / sqft_living END) AS price_per_sqft
FROM house_sales WHERE price IS NOT NULL AND date IS NOT NULL GROUP BY ALL
