-- Complete sales with an id passing the validity and room-area rules.
WITH c AS ({complete_sales})
SELECT * FROM c
WHERE id IS NOT NULL AND sqft_lot15 > 0 AND bedrooms > 0 AND bathrooms > 0 AND floors > 0 AND sqft_living > 0
  AND yr_renovated <= yr_built
  AND (CAST(sqft_living AS DOUBLE) - 5 * bathrooms - 30) / CAST(bedrooms AS DOUBLE) >= 5
