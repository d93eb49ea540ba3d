SELECT prd_id, prd_key, prd_nm, coalesce(prd_cost, 0) AS prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM crm_prd_info
