SELECT product_number, count(*) AS duplicate_count FROM g_dim_products GROUP BY product_number HAVING count(*) > 1
