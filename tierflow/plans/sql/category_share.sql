SELECT category, total_sales, CAST(total_sales AS DOUBLE) / sum(total_sales) OVER () AS share
FROM (
    SELECT p_category AS category, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM g_reach
    WHERE sales_amount IS NOT NULL
    GROUP BY 1)
