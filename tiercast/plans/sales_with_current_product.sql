-- Every sale with its product's current name, category and price.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, change_id DESC) = 1),
cur AS (SELECT product_id, product_name, category, price AS current_price FROM w WHERE op <> 'delete')
SELECT s.sale_id, s.product_id, s.revenue, cur.product_name, cur.category, cur.current_price
FROM sales_raw s LEFT JOIN cur USING (product_id)
