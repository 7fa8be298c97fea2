-- Exact-size draw of 40 per cent of the training rows for trial 3.
WITH s AS ({split_forced_train}),
t AS (SELECT h.sale_id, h.id, h.price FROM house_sales h JOIN s USING (sale_id) WHERE s.side = 'train'),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:40:3:' || CAST(sale_id AS VARCHAR)), sale_id) AS rn,
             count(*) OVER () AS n FROM t)
SELECT sale_id, id, price FROM r WHERE rn <= floor(40 / 100.0 * n)
