SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM s_customers) AS rows_loaded
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM s_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM s_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM s_demographics)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM s_locations)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM s_categories)
