-- Every sale with its store's code, name, region and city.
SELECT s.sale_id, s.store_id, s.date, s.revenue, st.store_code, st.store_name, st.region, st.city
FROM sales_raw s LEFT JOIN stores st USING (store_id)
