WITH
masters AS (
    SELECT DISTINCT relation, master_key, upper(rtrim(master_key, ' ')) AS folded
    FROM (SELECT unnest(['demographics', 'locations']) AS relation, cst_key AS master_key FROM s_customers
          UNION ALL SELECT 'categories', id FROM s_categories
          UNION ALL SELECT 'sales', prd_key FROM s_products)
    WHERE master_key IS NOT NULL),
children AS (
    SELECT 'demographics' AS relation, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS child_key,
           regexp_replace(upper(rtrim(cid, ' ')), '^NAS', '') AS folded FROM erp_cust_az12
    UNION ALL SELECT 'locations', cid, upper(rtrim(cid, ' ')) FROM s_locations
    UNION ALL SELECT 'categories', cat_id, upper(rtrim(cat_id, ' ')) FROM s_products
    UNION ALL SELECT 'sales', sls_prd_key, upper(rtrim(sls_prd_key, ' ')) FROM s_sales)
SELECT c.relation, child_key, master_key, count(*) AS child_rows
FROM children c JOIN masters m ON c.relation = m.relation AND c.folded = m.folded
WHERE NOT EXISTS (SELECT 1 FROM masters x WHERE x.relation = c.relation AND x.master_key = c.child_key)
GROUP BY c.relation, child_key, master_key
