-- Groups of sales equal in every column but sale_id.
SELECT min(sale_id) AS keep_sale_id, count(*) AS n_copies, id, date, price
FROM house_sales
GROUP BY id, date, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, "view", condition, grade,
         sqft_above, sqft_basement, yr_built, yr_renovated, zipcode, lat, long, sqft_living15, sqft_lot15
HAVING count(*) > 1
