-- The current record of every house from sales and listings.
WITH r AS (
  SELECT id, 'sale' AS source, sale_id AS record_id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS day,
         1 AS is_sale, bedrooms, bathrooms, sqft_living, grade, price
  FROM house_sales WHERE id IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT id, 'listing', listing_id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE, 0,
         bedrooms, bathrooms, sqft_living, grade, NULL
  FROM house_listings WHERE id IS NOT NULL AND date IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day DESC, is_sale DESC, record_id DESC) AS rn FROM r),
p AS (SELECT id, arg_max(price, (day, record_id)) AS last_price FROM r WHERE source = 'sale' AND price IS NOT NULL GROUP BY id)
SELECT w.id, source, record_id, day, bedrooms, bathrooms, sqft_living, grade, p.last_price
FROM w LEFT JOIN p USING (id) WHERE rn = 1
