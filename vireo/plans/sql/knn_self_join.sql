-- Each sale's 15 nearest sales by brute force.
WITH p AS (SELECT sale_id, lat, long FROM house_sales
           WHERE lat IS NOT NULL AND long IS NOT NULL AND isfinite(lat) AND isfinite(long)),
d AS (SELECT q.sale_id, c.sale_id AS neighbor_sale_id,
             sqrt((q.lat - c.lat) * (q.lat - c.lat) + (q.long - c.long) * (q.long - c.long)) AS distance
      FROM p q, p c)
SELECT sale_id, CAST(row_number() OVER (PARTITION BY sale_id ORDER BY distance, neighbor_sale_id) AS INTEGER) AS rank,
       neighbor_sale_id, distance
FROM d QUALIFY rank <= 15
