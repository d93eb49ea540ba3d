SELECT customer_key, c_customer_id AS customer_id, c_country AS country,
       count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT product_key) AS products,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST((year(max(order_date)) - year(min(order_date))) * 12 + month(max(order_date)) - month(min(order_date))
            AS INTEGER) AS lifespan_months,
       CAST(sum(sales_amount) AS DOUBLE) / nullif(count(DISTINCT order_number), 0) AS avg_order_value
FROM g_reach
WHERE c_customer_id IS NOT NULL OR customer_key IS NOT NULL
GROUP BY customer_key, c_customer_id, c_country
