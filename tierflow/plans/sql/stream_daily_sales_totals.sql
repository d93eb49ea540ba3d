SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM s_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
