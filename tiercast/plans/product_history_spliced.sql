-- Product history (type 2) with every change in sequence order, whatever its arrival.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, change_id) AS next_at FROM v)
SELECT * EXCLUDE (updated_at, next_at), updated_at AS __start_at, next_at AS __end_at, next_at IS NULL AS __is_current
FROM h WHERE op <> 'delete'
