-- Per sale, its newest delivery within the last load where it occurs.
SELECT * FROM sales_raw
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_no DESC, ingested_at DESC) = 1
