-- Complete sales leaving at least 5 of living area per bedroom.
WITH c AS ({complete_sales}),
r AS (SELECT *, (CAST(sqft_living AS DOUBLE) - 5 * bathrooms - 30) / CAST(bedrooms AS DOUBLE) AS room_area
      FROM c WHERE bedrooms > 0 AND bathrooms > 0)
SELECT sale_id, id, price, bedrooms, bathrooms, sqft_living, room_area FROM r WHERE room_area >= 5
