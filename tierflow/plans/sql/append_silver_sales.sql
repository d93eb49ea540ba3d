SELECT * FROM s_sales
UNION ALL
SELECT * FROM s_sales
