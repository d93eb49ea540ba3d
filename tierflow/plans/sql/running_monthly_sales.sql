SELECT month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(month) ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM g_reach
    WHERE order_date IS NOT NULL
    GROUP BY 1)
