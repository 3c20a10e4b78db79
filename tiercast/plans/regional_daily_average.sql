-- Mean marked-up revenue and joined rows per store region and sale day.
WITH s AS (
  SELECT store_id, revenue,
         CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date
  FROM sales_raw)
SELECT st.region, s.date, avg(s.revenue * 1.05) AS avg_revenue, count(*) AS n_sales
FROM s JOIN stores st USING (store_id)
WHERE s.date IS NOT NULL
GROUP BY 1, 2
