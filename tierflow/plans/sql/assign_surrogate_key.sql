SELECT CAST(row_number() OVER (ORDER BY cst_id NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                                        cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
                                        cst_gndr NULLS FIRST, cst_create_date NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM s_customers
