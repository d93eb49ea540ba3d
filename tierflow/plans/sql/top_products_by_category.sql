SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, total_sales
FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_key ASC) AS rank
    FROM (
        SELECT p_category AS category, product_key, p_product_number AS product_number,
               CAST(sum(sales_amount) AS BIGINT) AS total_sales
        FROM g_reach
        WHERE product_key IS NOT NULL
        GROUP BY 1, 2, 3))
WHERE rank <= 5
