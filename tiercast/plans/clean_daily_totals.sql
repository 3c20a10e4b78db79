-- Daily marked-up totals over rows with positive revenue and a valid date.
WITH s AS (
  SELECT revenue,
         CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date
  FROM sales_raw)
SELECT date, sum(revenue * 1.05) AS total_revenue, count(*) AS n_sales
FROM s WHERE revenue > 0 AND date IS NOT NULL GROUP BY 1
