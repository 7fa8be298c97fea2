-- Sales with price and every feature (date included) present and not NaN.
SELECT * FROM house_sales
WHERE price IS NOT NULL AND NOT isnan(price) AND date IS NOT NULL
  AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND NOT isnan(bathrooms)
  AND sqft_living IS NOT NULL AND sqft_lot IS NOT NULL AND floors IS NOT NULL AND NOT isnan(floors)
  AND waterfront IS NOT NULL AND "view" IS NOT NULL AND condition IS NOT NULL AND grade IS NOT NULL
  AND sqft_above IS NOT NULL AND sqft_basement IS NOT NULL AND yr_built IS NOT NULL
  AND yr_renovated IS NOT NULL AND zipcode IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat)
  AND long IS NOT NULL AND NOT isnan(long) AND sqft_living15 IS NOT NULL AND sqft_lot15 IS NOT NULL
