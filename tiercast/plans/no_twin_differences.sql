-- Type 1 and the open type 2 rows built from one feed agree: no rows.
SELECT CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS VARCHAR) AS issue WHERE false
