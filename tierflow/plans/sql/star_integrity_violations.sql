SELECT f.* FROM g_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM g_dim_customers c WHERE c.customer_key = f.customer_key)
   OR NOT EXISTS (SELECT 1 FROM g_dim_products p WHERE p.product_key = f.product_key)
