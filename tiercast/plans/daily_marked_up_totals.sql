-- Total marked-up revenue per strictly parsed sale day over all raw sales.
SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       sum(revenue * 1.05) AS total_revenue
FROM sales_raw
GROUP BY 1
