-- Seeded 75/25 split with unscoreable rows forced into training.
WITH f AS (SELECT sale_id, (id IS NULL OR price IS NULL OR isnan(price) OR sqft_lot15 < 0) AS forced FROM house_sales),
r AS (SELECT sale_id, row_number() OVER (ORDER BY md5('42:' || CAST(sale_id AS VARCHAR)), sale_id) AS rn,
             count(*) OVER () AS n FROM f WHERE NOT forced)
SELECT sale_id, 'train' AS side, TRUE AS forced FROM f WHERE forced
UNION ALL
SELECT sale_id, CASE WHEN rn <= floor(0.75 * n) THEN 'train' ELSE 'test' END, FALSE FROM r
