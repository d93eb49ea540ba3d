SELECT * FROM s_products WHERE prd_cost IS NULL OR prd_cost < 0
