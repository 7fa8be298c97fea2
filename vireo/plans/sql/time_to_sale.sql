-- The Kaplan-Meier estimate of days on offer for each postal area.
WITH s AS (SELECT id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS day FROM house_sales WHERE id IS NOT NULL AND date IS NOT NULL),
l AS (SELECT id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS day, listing_id, zipcode FROM house_listings WHERE id IS NOT NULL AND date IS NOT NULL),
e AS (SELECT l.*, (SELECT min(s.day) FROM s WHERE s.id = l.id AND s.day >= l.day) AS sale_day FROM l),
o AS (SELECT id, sale_day, min(day) AS start, arg_min(zipcode, (day, listing_id)) AS zipcode FROM e GROUP BY id, sale_day),
d AS (SELECT zipcode, sale_day IS NOT NULL AS sold,
             coalesce(sale_day, (SELECT max(day) FROM (SELECT day FROM s UNION ALL SELECT day FROM l))) - start AS days FROM o),
n AS (SELECT a.zipcode, a.days, (SELECT count(*) FROM d b WHERE b.zipcode = a.zipcode AND b.days >= a.days) AS n_open, count(*) AS n_sold
      FROM d a WHERE a.sold GROUP BY a.zipcode, a.days)
SELECT zipcode, CAST(days AS INTEGER) AS days, n_open, n_sold,
       product(1 - n_sold / n_open) OVER (PARTITION BY zipcode ORDER BY days) AS share_unsold FROM n
