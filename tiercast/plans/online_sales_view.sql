-- Positive online sales, renamed.
SELECT sale_id, customer_id, date AS sale_day, revenue AS amount, ingested_at
FROM sales_raw
WHERE revenue > 0 AND lower(trim(channel, ' ' || chr(9) || chr(13) || chr(10))) = 'online'
