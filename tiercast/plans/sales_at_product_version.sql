-- Each dated sale with the spliced product version valid at the start of its day.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, change_id) AS next_at FROM v),
ver AS (SELECT product_id, updated_at AS s, next_at AS e, product_name, price FROM h WHERE op <> 'delete'),
sl AS (SELECT sale_id, product_id, CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS d FROM sales_raw
       WHERE product_id IS NOT NULL AND regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
         AND try_strptime(date, '%m-%d-%Y') IS NOT NULL)
SELECT sl.sale_id, sl.product_id, sl.d AS date, ver.s AS version_start, ver.product_name, ver.price AS list_price
FROM sl LEFT JOIN ver ON ver.product_id = sl.product_id
  AND ver.s <= CAST(sl.d AS TIMESTAMP) AND (ver.e IS NULL OR CAST(sl.d AS TIMESTAMP) < ver.e)
