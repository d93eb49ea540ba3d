SELECT c_country AS country, p_category AS category, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(*) AS lines
FROM g_reach
GROUP BY 1, 2
