-- Complete sales passing the area, room, floor and renovation rules.
WITH c AS ({complete_sales})
SELECT sale_id, id, price, bedrooms, bathrooms, floors, sqft_living, sqft_lot15, yr_built, yr_renovated FROM c
WHERE sqft_lot15 > 0 AND bedrooms > 0 AND bathrooms > 0 AND floors > 0 AND sqft_living > 0 AND yr_renovated <= yr_built
