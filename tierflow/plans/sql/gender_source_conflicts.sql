SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
       count(*) AS n_rows
FROM s_customers c LEFT JOIN s_demographics d ON c.cst_key = d.cid
GROUP BY ALL
ORDER BY crm_gender NULLS FIRST, erp_gender NULLS FIRST
