SELECT sls_ord_num AS order_number, count(*) AS lines, count(DISTINCT sls_prd_key) AS products,
       count(DISTINCT sls_cust_id) AS customers, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS ship_date
FROM s_sales
GROUP BY sls_ord_num
