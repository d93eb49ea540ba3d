WITH
cells AS (
    SELECT f.*, CAST(year(f.order_date) AS INTEGER) AS year, c.country, p.category, p.product_line
    FROM g_fact_sales f
    LEFT JOIN g_dim_products p ON f.product_key = p.product_key
    LEFT JOIN g_dim_customers c ON f.customer_key = c.customer_key
)
SELECT concat_ws('+', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(product_line) = 0 THEN 'product_line' END) AS level,
       year, country, category, product_line, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM cells GROUP BY CUBE (year, country, category, product_line)
