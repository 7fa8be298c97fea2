-- The raw sales, unchanged.
SELECT * FROM house_sales
