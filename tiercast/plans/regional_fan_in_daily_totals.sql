-- Daily marked-up totals and row counts over both regional feeds.
WITH u AS (SELECT date, revenue FROM sales_north UNION ALL SELECT date, revenue FROM sales_south)
SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       sum(revenue * 1.05) AS total_revenue, count(*) AS n_rows
FROM u GROUP BY 1
