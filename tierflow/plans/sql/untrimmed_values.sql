SELECT table_name, column_name, value, count(*) AS n_rows
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM s_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM s_products
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM s_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM s_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_categories)
WHERE value <> trim(value, ' ')
GROUP BY ALL
