-- Marked-up revenue of current sales by month, region and category on the sale day.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS d
  FROM sales_raw
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, change_id) AS next_at FROM v),
ver AS (SELECT * FROM h WHERE op <> 'delete')
SELECT CAST(date_trunc('month', cur.d) AS DATE) AS month, stores.region, ver.category,
       sum(cur.revenue * 1.05) AS total_revenue, count(*) AS n_sales
FROM cur LEFT JOIN stores ON stores.store_id = cur.store_id
LEFT JOIN ver ON ver.product_id = cur.product_id AND ver.updated_at <= CAST(cur.d AS TIMESTAMP)
  AND (ver.next_at IS NULL OR CAST(cur.d AS TIMESTAMP) < ver.next_at)
WHERE cur.d IS NOT NULL
GROUP BY 1, 2, 3
