SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM g_reach
WHERE order_date IS NOT NULL
GROUP BY 1
