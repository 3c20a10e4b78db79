WITH w AS (SELECT sale_id, load_no, ingested_at, store_id, customer_id, revenue,
                  CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date
           FROM sales_raw QUALIFY row_number() OVER (PARTITION BY sale_id, load_no ORDER BY ingested_at DESC) = 1),
v AS (SELECT *, row_number() OVER k AS n, lead(load_no) OVER k AS next_load, lead(store_id) OVER k AS next_store, lead(date) OVER k AS next_date,
             lead(customer_id) OVER k AS next_customer, lead(revenue) OVER k AS next_revenue,
             lag(store_id) OVER k AS last_store, lag(date) OVER k AS last_date, lag(customer_id) OVER k AS last_customer, lag(revenue) OVER k AS last_revenue
      FROM w WINDOW k AS (PARTITION BY sale_id ORDER BY ingested_at)),
e AS (SELECT store_id, date, load_no FROM v
      WHERE n = 1 OR (store_id, date, customer_id, revenue) IS DISTINCT FROM (last_store, last_date, last_customer, last_revenue)
      UNION ALL
      SELECT store_id, date, next_load FROM v
      WHERE next_load IS NOT NULL AND (store_id, date, customer_id, revenue) IS DISTINCT FROM (next_store, next_date, next_customer, next_revenue)),
c AS (SELECT store_id, date, max(load_no) AS changed_load FROM e GROUP BY store_id, date)
SELECT store_id, date, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers, min(revenue) AS min_revenue,
       max(revenue) AS max_revenue, median(revenue) AS median_revenue, any_value(changed_load) AS changed_load
FROM v JOIN c USING (store_id, date) WHERE next_load IS NULL AND date IS NOT NULL GROUP BY store_id, date
