-- Each listing's latest sale of the same house on or before the listing day.
WITH s AS (SELECT id, sale_id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS d, price FROM house_sales
           WHERE id IS NOT NULL AND price IS NOT NULL AND date IS NOT NULL),
l AS (SELECT listing_id, id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS d FROM house_listings
      WHERE id IS NOT NULL AND date IS NOT NULL)
SELECT l.listing_id, l.id, arg_max(s.sale_id, (s.d, s.sale_id)) AS sale_id, max(s.d) AS sale_date,
       arg_max(s.price, (s.d, s.sale_id)) AS price
FROM l JOIN s ON l.id = s.id AND s.d <= l.d
GROUP BY l.listing_id, l.id
