-- Pass and fail counts per load for the sales rules.
WITH s AS (
  SELECT load_no,
         coalesce(customer_id IS NOT NULL, false) AS valid_id,
         coalesce(revenue > 0, false) AS positive_revenue,
         coalesce(regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  AND try_strptime(date, '%m-%d-%Y') IS NOT NULL, false) AS valid_date
  FROM sales_raw)
SELECT 'sales_raw' AS dataset, load_no, 'valid_id' AS rule, 'warn' AS action,
       CAST(count_if(valid_id) AS BIGINT) AS passed, CAST(count_if(NOT valid_id) AS BIGINT) AS failed
FROM s GROUP BY load_no
UNION ALL
SELECT 'sales_raw', load_no, 'positive_revenue', 'drop',
       CAST(count_if(positive_revenue) AS BIGINT), CAST(count_if(NOT positive_revenue) AS BIGINT)
FROM s GROUP BY load_no
UNION ALL
SELECT 'sales_raw', load_no, 'valid_date', 'drop',
       CAST(count_if(valid_date) AS BIGINT), CAST(count_if(NOT valid_date) AS BIGINT)
FROM s GROUP BY load_no
