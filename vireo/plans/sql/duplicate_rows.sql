-- Sales whose house id occurs more than once.
WITH n AS (SELECT id, count(*) AS n_sales FROM house_sales WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT s.sale_id, s.id, s.date, s.price, n.n_sales FROM house_sales s JOIN n USING (id)
