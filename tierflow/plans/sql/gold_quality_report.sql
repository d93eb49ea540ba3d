SELECT 'unique_key' AS check_name, 'dim_customers' AS table_name,
       (SELECT count(*) FROM (SELECT customer_key FROM g_dim_customers GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'unique_key', 'dim_products',
       (SELECT count(*) FROM (SELECT product_key FROM g_dim_products GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'star_integrity', 'fact_sales',
       (SELECT count(*) FROM g_fact_sales f
        WHERE NOT EXISTS (SELECT 1 FROM g_dim_customers c WHERE c.customer_key = f.customer_key)
           OR NOT EXISTS (SELECT 1 FROM g_dim_products p WHERE p.product_key = f.product_key))
