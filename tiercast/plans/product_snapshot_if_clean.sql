-- The product change snapshot when no row lacks a key or timestamp, otherwise nothing.
SELECT * FROM product_changes
WHERE (SELECT count(*) FROM product_changes WHERE product_id IS NULL OR updated_at IS NULL) = 0
