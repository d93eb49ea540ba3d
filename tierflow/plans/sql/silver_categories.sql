SELECT * FROM s_categories
