SELECT prd_id, cat_id, prd_key, prd_nm FROM s_products p
WHERE NOT EXISTS (SELECT 1 FROM s_sales s WHERE s.sls_prd_key = p.prd_key)
