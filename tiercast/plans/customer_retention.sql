WITH c AS (SELECT * FROM sales_raw QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
s AS (SELECT customer_id, revenue, date_trunc('month', try_strptime(date, '%m-%d-%Y'))::DATE AS month FROM c
      WHERE customer_id IS NOT NULL AND revenue > 0 AND regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
        AND try_strptime(date, '%m-%d-%Y') IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM s),
n AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM f GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) / any_value(size) AS retention, sum(revenue * 1.05) AS total_revenue
FROM f JOIN n USING (cohort_month) GROUP BY cohort_month, month
