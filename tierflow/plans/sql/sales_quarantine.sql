SELECT *
FROM (
    SELECT s.*,
           list_filter([
               CASE WHEN sls_order_dt IS NULL THEN 'no_order_date' END,
               CASE WHEN sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt THEN 'date_order' END,
               CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0
                         OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price
                    THEN 'amount' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = s.sls_prd_key)
                    THEN 'unknown_product' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id)
                    THEN 'unknown_customer' END], lambda x: x IS NOT NULL) AS reasons
    FROM s_sales s)
WHERE len(reasons) > 0
