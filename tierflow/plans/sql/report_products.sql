SELECT product_key, p_product_number AS product_number, p_category AS category, p_subcategory AS subcategory,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(sales_amount) AS DOUBLE) / nullif(sum(quantity), 0) AS avg_selling_price
FROM g_reach
WHERE product_key IS NOT NULL
GROUP BY product_key, p_product_number, p_category, p_subcategory
