SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM g_dim_customers) AS rows
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM g_dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM g_fact_sales)
