-- Revenue sum, count, mean, minimum and maximum per store and strictly parsed sale day.
WITH s AS (
  SELECT store_id, revenue,
         CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date
  FROM sales_raw)
SELECT store_id, date, sum(revenue) AS total_revenue, count(revenue) AS n_sales,
       sum(revenue) / nullif(count(revenue), 0) AS avg_revenue, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM s WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
