SELECT category_id, product_rows, category_rows,
       CASE WHEN category_rows = 0 THEN 'no_category' WHEN product_rows = 0 THEN 'no_products'
            WHEN category_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM (
    SELECT category_id, CAST(sum(p) AS BIGINT) AS product_rows, CAST(sum(k) AS BIGINT) AS category_rows
    FROM (SELECT cat_id AS category_id, 1 AS p, 0 AS k FROM s_products
          UNION ALL SELECT id, 0, 1 FROM s_categories)
    WHERE category_id IS NOT NULL
    GROUP BY category_id)
