SELECT p.prd_id AS product_id, p.cat_id AS category_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       k.cat AS category, k.subcat AS subcategory, p.prd_cost AS cost, p.prd_line AS product_line,
       p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current,
       CAST(row_number() OVER (PARTITION BY p.cat_id, p.prd_key
                               ORDER BY p.prd_start_dt NULLS FIRST, p.prd_id NULLS FIRST, p.prd_end_dt NULLS FIRST,
                                        p.prd_nm NULLS FIRST, p.prd_cost NULLS FIRST, p.prd_line NULLS FIRST,
                                        k.cat NULLS FIRST, k.subcat NULLS FIRST) AS INTEGER) AS version
FROM s_products p
LEFT JOIN s_categories k ON p.cat_id = k.id
