-- Mean grade, view and waterfront over each sale's 15 nearest sales.
WITH k AS ({knn_self_join}),
m AS (SELECT k.sale_id,
        CASE WHEN count(n.grade) = count(*) THEN avg(n.grade) END AS grade_closest15,
        CASE WHEN count(n."view") = count(*) THEN avg(n."view") END AS view_closest15,
        CASE WHEN count(n.waterfront) = count(*) THEN avg(n.waterfront) END AS waterfront_closest15
      FROM k JOIN house_sales n ON n.sale_id = k.neighbor_sale_id GROUP BY k.sale_id)
SELECT s.sale_id, m.grade_closest15, m.view_closest15, m.waterfront_closest15
FROM house_sales s LEFT JOIN m USING (sale_id)
