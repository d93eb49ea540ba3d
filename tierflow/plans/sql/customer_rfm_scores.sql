WITH
report AS (
    SELECT customer_key, c_customer_id AS customer_id, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales
    FROM g_reach WHERE customer_key IS NOT NULL
    GROUP BY customer_key, c_customer_id)
SELECT customer_key, customer_id, last_order_date, orders, total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM report
