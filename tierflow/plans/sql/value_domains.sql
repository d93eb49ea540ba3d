SELECT table_name, column_name, value, count(*) AS n_rows
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value
    FROM s_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM s_products
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM s_demographics
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM s_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_categories)
GROUP BY ALL
