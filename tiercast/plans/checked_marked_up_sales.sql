-- Raw sales passing the positive revenue and valid date rules, dated and marked up.
SELECT * REPLACE (CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS date, revenue * 1.05 AS revenue)
FROM sales_raw
WHERE revenue > 0 AND regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
  AND try_strptime(date, '%m-%d-%Y') IS NOT NULL
