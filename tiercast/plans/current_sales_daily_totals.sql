-- Daily marked-up totals over the current row of every sale.
WITH cur AS (
  SELECT * FROM sales_raw
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1)
SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       sum(revenue * 1.05) AS total_revenue, count(*) AS n_sales
FROM cur GROUP BY 1
