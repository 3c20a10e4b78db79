-- Raw sales with a known customer and positive revenue.
SELECT * FROM sales_raw WHERE customer_id IS NOT NULL AND revenue > 0
