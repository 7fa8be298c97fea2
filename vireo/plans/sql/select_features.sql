-- Row identity, key, label and the feature columns.
SELECT sale_id, id, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, "view", condition,
       grade, sqft_above, sqft_basement, yr_built, zipcode, lat, long, sqft_living15, sqft_lot15
FROM house_sales
