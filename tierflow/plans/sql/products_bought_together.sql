WITH
items AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details
          WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
held AS (SELECT sls_prd_key, count(*) AS n FROM items GROUP BY sls_prd_key),
pairs AS (SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS orders_both
          FROM items a JOIN items b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
          GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * CAST((SELECT count(DISTINCT sls_ord_num) FROM items) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON product_a = a.sls_prd_key JOIN held b ON product_b = b.sls_prd_key
