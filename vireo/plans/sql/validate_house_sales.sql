-- The first training rule each sale breaks.
WITH c AS (SELECT sale_id, TRUE AS complete FROM ({complete_sales}))
SELECT s.sale_id, s.id,
  CASE WHEN c.complete IS NULL THEN 'missing_value'
       WHEN s.id IS NULL THEN 'missing_id'
       WHEN sqft_lot15 <= 0 THEN 'bad_lot'
       WHEN yr_renovated > yr_built THEN 'bad_renovation'
       WHEN bedrooms <= 0 OR bathrooms <= 0 THEN 'bad_rooms'
       WHEN floors <= 0 THEN 'bad_floors'
       WHEN sqft_living <= 0 THEN 'bad_living'
       WHEN (CAST(sqft_living AS DOUBLE) - 5 * bathrooms - 30) / CAST(bedrooms AS DOUBLE) < 5 THEN 'small_rooms'
  END AS reason
FROM house_sales s LEFT JOIN c USING (sale_id)
