-- Best reachable contact and lifetime sales of every customer.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS d
  FROM sales_raw
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
s AS (SELECT customer_id, count(*) AS n, sum(revenue) AS r, min(d) AS a, max(d) AS b FROM cur GROUP BY 1),
c AS (SELECT * FROM contacts
      WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?', 's'), false)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, contact_id DESC) = 1),
ids AS (SELECT customer_id FROM cur UNION SELECT customer_id FROM contacts)
SELECT ids.customer_id, c.contact_id, c.full_name, c.email, coalesce(s.n, 0) AS n_sales,
       s.r AS total_revenue, s.a AS first_sale, s.b AS last_sale
FROM ids LEFT JOIN c USING (customer_id) LEFT JOIN s USING (customer_id)
WHERE ids.customer_id IS NOT NULL
