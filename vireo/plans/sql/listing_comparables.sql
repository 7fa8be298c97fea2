-- Mean price of the 15 nearest priced sales of each listing.
WITH q AS (SELECT listing_id, lat, long FROM house_listings WHERE lat IS NOT NULL AND long IS NOT NULL),
c AS (SELECT sale_id, lat, long, price FROM house_sales WHERE lat IS NOT NULL AND long IS NOT NULL AND price IS NOT NULL),
d AS (SELECT q.listing_id, c.sale_id, c.price,
             sqrt((q.lat - c.lat) * (q.lat - c.lat) + (q.long - c.long) * (q.long - c.long)) AS distance
      FROM q, c
      QUALIFY row_number() OVER (PARTITION BY q.listing_id ORDER BY distance, c.sale_id) <= 15)
SELECT listing_id, avg(price) AS mean_price, max(distance) AS max_distance FROM d GROUP BY listing_id
