-- Complete sales.
WITH c AS ({complete_sales})
SELECT sale_id, id, price, bedrooms, sqft_living, lat, long FROM c
