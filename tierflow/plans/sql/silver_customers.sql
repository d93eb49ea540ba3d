SELECT * FROM s_customers
