-- The newest delivered row of every sale.
SELECT * FROM sales_raw
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
