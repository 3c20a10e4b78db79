WITH w AS (SELECT * FROM sales_raw QUALIFY row_number() OVER (PARTITION BY sale_id, load_no ORDER BY ingested_at DESC) = 1),
v AS (SELECT *, lag(load_no) OVER k AS earlier, lead(load_no) OVER k AS later FROM w WINDOW k AS (PARTITION BY sale_id ORDER BY load_no))
SELECT load_no AS change_load, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update_postimage' END AS change_type,
       * EXCLUDE (earlier, later)
FROM v
UNION ALL
SELECT later AS change_load, 'update_preimage' AS change_type, * EXCLUDE (earlier, later) FROM v WHERE later IS NOT NULL
