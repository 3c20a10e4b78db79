-- Both regional feeds appended, columns matched by name.
SELECT sale_id, customer_id, store_id, date, revenue, channel, NULL::VARCHAR AS promo_code, ingested_at, load_no
FROM sales_north
UNION ALL
SELECT sale_id, customer_id, store_id, date, revenue, NULL::VARCHAR, promo_code, ingested_at, load_no
FROM sales_south
