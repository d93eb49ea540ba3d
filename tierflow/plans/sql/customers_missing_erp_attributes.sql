SELECT *
FROM (
    SELECT c.cst_id, c.cst_key,
           NOT EXISTS (SELECT 1 FROM s_demographics d WHERE d.cid = c.cst_key) AS missing_demographics,
           NOT EXISTS (SELECT 1 FROM s_locations l WHERE l.cid = c.cst_key) AS missing_location
    FROM s_customers c)
WHERE missing_demographics OR missing_location
