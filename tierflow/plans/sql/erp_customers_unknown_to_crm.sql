SELECT d.* FROM s_demographics d WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_key = d.cid)
