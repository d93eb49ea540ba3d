SELECT * FROM g_fact_sales
