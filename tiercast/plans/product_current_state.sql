-- Current state per product from the change feed (type 1).
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, change_id DESC) = 1)
SELECT * EXCLUDE (updated_at) FROM w WHERE op <> 'delete'
