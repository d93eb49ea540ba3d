WITH
members AS (
    SELECT 'customer' AS dimension, CAST(cst_id AS VARCHAR) AS natural_key, cst_id AS id,
           bool_or(coalesce(cst_create_date < DATE '2024-01-01', false)) AS early
    FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id
    UNION ALL
    SELECT 'product', substring(prd_key, 7), 0, bool_or(coalesce(prd_start_dt < TIMESTAMP '2024-01-01', false))
    FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY substring(prd_key, 7)
)
SELECT dimension, natural_key,
       row_number() OVER (PARTITION BY dimension ORDER BY early DESC, id, natural_key) AS surrogate_key,
       CAST(CASE WHEN early THEN 1 ELSE 2 END AS INTEGER) AS load_no
FROM members
