-- Negatives and impossible renovation years set to 0.
SELECT sale_id, id,
  CASE WHEN sqft_lot15 < 0 THEN 0 ELSE sqft_lot15 END AS sqft_lot15,
  CASE WHEN bedrooms < 0 THEN 0 ELSE bedrooms END AS bedrooms,
  CASE WHEN bathrooms < 0 THEN 0.0 ELSE bathrooms END AS bathrooms,
  CASE WHEN floors < 0 THEN 0.0 ELSE floors END AS floors,
  CASE WHEN sqft_living < 0 THEN 0 ELSE sqft_living END AS sqft_living,
  yr_built,
  CASE WHEN yr_renovated > yr_built THEN 0 ELSE yr_renovated END AS yr_renovated
FROM house_sales
