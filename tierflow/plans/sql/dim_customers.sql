SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender,
       birthdate, create_date
FROM g_dim_customers
