SELECT * FROM g_dim_products
