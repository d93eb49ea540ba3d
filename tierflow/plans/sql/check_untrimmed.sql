SELECT * FROM s_customers WHERE cst_key <> trim(cst_key, ' ')
