SELECT customer_number, count(*) AS duplicate_count FROM g_customer_rows GROUP BY 1 HAVING count(*) > 1
