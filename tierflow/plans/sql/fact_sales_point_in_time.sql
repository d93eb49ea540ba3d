SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       p.prd_id AS product_id, p.prd_cost AS cost,
       CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT) AS margin
FROM s_sales s
LEFT JOIN s_products p
  ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
