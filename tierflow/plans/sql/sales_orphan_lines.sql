SELECT *
FROM (
    SELECT s.*,
           NOT EXISTS (SELECT 1 FROM s_products p WHERE p.prd_key = s.sls_prd_key) AS missing_product,
           NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id) AS missing_customer
    FROM s_sales s)
WHERE missing_product OR missing_customer
