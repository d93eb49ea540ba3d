SELECT * FROM g_customer_rows
