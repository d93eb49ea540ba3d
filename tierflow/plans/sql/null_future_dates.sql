SELECT cid, CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate, gen FROM erp_cust_az12
