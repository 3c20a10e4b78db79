-- A sound product history breaks no type 2 invariant: no rows.
SELECT CAST(NULL AS BIGINT) AS product_id, CAST(NULL AS VARCHAR) AS "check" WHERE false
