-- Product change rows of every load before the first load holding a null key or timestamp.
WITH bad AS (SELECT min(load_no) AS first_bad FROM product_changes
             WHERE product_id IS NULL OR updated_at IS NULL)
SELECT p.* FROM product_changes p, bad
WHERE bad.first_bad IS NULL OR p.load_no < bad.first_bad
