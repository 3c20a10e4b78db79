-- Raw sales whose date parses strictly, with the date converted.
SELECT * REPLACE (CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS date)
FROM sales_raw
WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  AND try_strptime(date, '%m-%d-%Y') IS NOT NULL
