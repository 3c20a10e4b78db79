-- Marked-up revenue totals and row counts per store and strictly parsed sale day.
SELECT store_id,
       CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       sum(revenue * 1.05) AS total_revenue, count(*) AS n_rows
FROM sales_raw WHERE store_id IS NOT NULL GROUP BY 1, 2
