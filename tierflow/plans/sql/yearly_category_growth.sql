WITH yearly AS (
    SELECT p_category AS category, CAST(year(order_date) AS INTEGER) AS year,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM g_reach
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2)
SELECT y.category, y.year, y.total_sales, p.total_sales AS prior_year_sales, y.total_sales - p.total_sales AS change
FROM yearly y
LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category AND p.year = y.year - 1
