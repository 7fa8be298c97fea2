-- Consecutive sale pairs of each house with the change in price.
WITH s AS (SELECT id, sale_id, strptime(substr(date, 1, 8), '%Y%m%d')::DATE AS d, price FROM house_sales
           WHERE id IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL),
l AS (SELECT *, lag(sale_id) OVER w AS prev_sale_id, lag(d) OVER w AS pd, lag(price) OVER w AS pp FROM s
      WINDOW w AS (PARTITION BY id ORDER BY d, sale_id))
SELECT id, sale_id, prev_sale_id, CAST(d - pd AS INTEGER) AS days, price - pp AS change, price / pp AS ratio
FROM l WHERE prev_sale_id IS NOT NULL
