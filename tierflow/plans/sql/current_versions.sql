SELECT * FROM s_products WHERE prd_end_dt IS NULL
