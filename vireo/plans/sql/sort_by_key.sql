-- Sales in id order, null ids last, with their position.
SELECT row_number() OVER (ORDER BY id ASC NULLS LAST, sale_id) AS position, sale_id, id, price FROM house_sales
