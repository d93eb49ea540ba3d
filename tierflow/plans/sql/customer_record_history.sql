SELECT cst_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER w - 1 AS DATE) AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM crm_cust_info
WHERE cst_id IS NOT NULL
WINDOW w AS (PARTITION BY cst_id
             ORDER BY cst_create_date ASC NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                      cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST)
