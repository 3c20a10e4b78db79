-- Current price per product and store (type 1).
WITH v AS (SELECT DISTINCT * FROM price_changes WHERE version IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY version DESC, change_id DESC) = 1)
SELECT * EXCLUDE (version) FROM w WHERE change_kind <> 'remove'
