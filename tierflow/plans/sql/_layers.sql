-- Silver and gold relations of the sales warehouse over the raw tables, as common table
-- expressions shared by every reference query. Reporting date: 2026-01-01.
WITH
s_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
               AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL)
    WHERE rn = 1
),
s_products AS (
    SELECT prd_id,
           replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
           substring(prd_key, 7) AS prd_key,
           prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
                WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
               PARTITION BY prd_key
               ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                        prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) - 1 AS DATE)
               AS prd_end_dt
    FROM crm_prd_info
),
s_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
                THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
           sls_quantity,
           CASE WHEN sls_price IS NULL OR sls_price <= 0
                THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price
    FROM crm_sales_details
),
s_demographics AS (
    SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
s_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
                ELSE cntry END AS cntry
    FROM erp_loc_a101
),
s_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
g_customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM s_customers c
    LEFT JOIN s_demographics d ON c.cst_key = d.cid
    LEFT JOIN s_locations l ON c.cst_key = l.cid
),
g_dim_customers AS (
    SELECT CAST(row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                        last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
                        birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
    FROM g_customer_rows
),
g_product_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           k.cat AS category, k.subcat AS subcategory, k.maintenance AS maintenance, p.prd_cost AS cost,
           p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM s_products p
    LEFT JOIN s_categories k ON p.cat_id = k.id
    WHERE p.prd_end_dt IS NULL
),
g_dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                        product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                        subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
                        product_line NULLS FIRST) AS BIGINT) AS product_key, *
    FROM g_product_rows
),
g_fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price
    FROM s_sales s
    LEFT JOIN g_dim_products p ON s.sls_prd_key = p.product_number
    LEFT JOIN g_dim_customers c ON s.sls_cust_id = c.customer_id
),
g_reach AS (
    SELECT f.*, p.product_number AS p_product_number, p.category AS p_category, p.subcategory AS p_subcategory,
           c.customer_id AS c_customer_id, c.country AS c_country, c.birthdate AS c_birthdate
    FROM g_fact_sales f
    LEFT JOIN g_dim_products p ON f.product_key = p.product_key
    LEFT JOIN g_dim_customers c ON f.customer_key = c.customer_key
)
