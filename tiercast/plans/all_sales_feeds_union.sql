-- Both regional feeds and the raw sales appended, columns matched by name.
SELECT sale_id, customer_id, store_id, NULL::BIGINT AS product_id, date, revenue, NULL::INTEGER AS quantity,
       NULL::VARCHAR AS currency, channel, NULL::VARCHAR AS note, NULL::VARCHAR AS promo_code, ingested_at, load_no
FROM sales_north
UNION ALL
SELECT sale_id, customer_id, store_id, NULL, date, revenue, NULL, NULL, NULL, NULL, promo_code, ingested_at, load_no
FROM sales_south
UNION ALL
SELECT sale_id, customer_id, store_id, product_id, date, revenue, quantity, currency, channel, note, NULL,
       ingested_at, load_no
FROM sales_raw
