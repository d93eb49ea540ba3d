SELECT 'primary_key' AS check_name, 'crm_cust_info' AS table_name,
       (SELECT count(*) FROM (SELECT cst_id FROM s_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL))
           AS violations
UNION ALL SELECT 'untrimmed', 'crm_cust_info', (SELECT count(*) FROM s_customers WHERE cst_key <> trim(cst_key, ' '))
UNION ALL SELECT 'primary_key', 'crm_prd_info',
       (SELECT count(*) FROM (SELECT prd_id FROM s_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))
UNION ALL SELECT 'untrimmed', 'crm_prd_info', (SELECT count(*) FROM s_products WHERE prd_nm <> trim(prd_nm, ' '))
UNION ALL SELECT 'non_negative_cost', 'crm_prd_info',
       (SELECT count(*) FROM s_products WHERE prd_cost IS NULL OR prd_cost < 0)
UNION ALL SELECT 'date_order', 'crm_prd_info', (SELECT count(*) FROM s_products WHERE prd_end_dt < prd_start_dt)
UNION ALL SELECT 'invalid_due_date', 'crm_sales_details',
       (SELECT count(*) FROM crm_sales_details
        WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101
           OR sls_due_dt < 19000101)
UNION ALL SELECT 'date_order', 'crm_sales_details',
       (SELECT count(*) FROM s_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
UNION ALL SELECT 'amount_consistency', 'crm_sales_details',
       (SELECT count(*) FROM (
           SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
           WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0
              OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price))
UNION ALL SELECT 'birthdate_range', 'erp_cust_az12',
       (SELECT count(DISTINCT bdate) FROM s_demographics
        WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01')
UNION ALL SELECT 'untrimmed', 'erp_px_cat_g1v2',
       (SELECT count(*) FROM s_categories
        WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' '))
