WITH l AS (SELECT load_no AS l FROM sales_raw UNION SELECT load_no FROM product_changes),
s AS (SELECT l, product_id, revenue FROM l JOIN sales_raw ON load_no <= l
      QUALIFY row_number() OVER (PARTITION BY l, sale_id ORDER BY ingested_at DESC) = 1),
p AS (SELECT l, product_id, CASE WHEN op <> 'delete' THEN category END AS category
      FROM l JOIN product_changes ON load_no <= l AND product_id IS NOT NULL AND updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY l, product_id ORDER BY updated_at DESC, change_id DESC) = 1)
SELECT l AS load_no, category, count(*) AS n_sales, sum(revenue * 1.05) AS total_revenue
FROM s LEFT JOIN p USING (l, product_id) GROUP BY l, category
