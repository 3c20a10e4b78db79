-- Every product's spliced version valid at 2024-01-01 00:00:00.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, change_id) AS next_at FROM v)
SELECT product_id, change_id, product_name, category, price, status, updated_at AS __start_at
FROM h WHERE op <> 'delete' AND updated_at <= TIMESTAMP '2024-01-01 00:00:00'
  AND (next_at IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < next_at)
