-- Raw sales conformed to a clean schema, rows without date or revenue removed.
SELECT * FROM (
  SELECT sale_id, customer_id, store_id, product_id,
         CASE WHEN regexp_full_match(trim(date, ' ' || chr(9)), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(trim(date, ' ' || chr(9)), '%m-%d-%Y') AS DATE) END AS sale_date,
         revenue, quantity,
         upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
         lower(regexp_replace(replace(channel, chr(8203), ''), '^\s+|\s+$', '', 'g')) AS channel,
         ingested_at
  FROM sales_raw)
WHERE sale_date IS NOT NULL AND revenue IS NOT NULL
