SELECT * FROM s_locations
