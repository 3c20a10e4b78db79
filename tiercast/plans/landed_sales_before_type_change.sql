WITH o AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM landed_web_sales WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (SELECT load_no, j, unnest(json_keys(j)) AS field FROM o),
t AS (SELECT DISTINCT load_no, field, CASE json_type(j, '$."' || field || '"') WHEN 'UBIGINT' THEN 'whole' WHEN 'BIGINT' THEN 'whole' ELSE json_type(j, '$."' || field || '"') END AS kind FROM k),
n AS (SELECT *, min(load_no) OVER (PARTITION BY field) AS first_load FROM t WHERE kind <> 'NULL'),
f AS (SELECT field, list_sort(list(kind)) AS kinds FROM n WHERE load_no = first_load GROUP BY field),
bad AS (SELECT min(load_no) AS load_no FROM n JOIN f USING (field)
        WHERE NOT (list_contains(kinds, kind) AND len(list_filter(kinds, lambda x: x NOT IN ('whole', 'DOUBLE'))) < len(kinds) + (len(kinds) = 1)::INT
                   AND (len(kinds) = 1 OR kinds = ['DOUBLE', 'whole']) OR kind = 'whole' AND list_contains(kinds, 'DOUBLE')))
SELECT file_name, line_no, landed_at, (j->>'$.sale_id')::BIGINT AS sale_id, (j->>'$.customer_id')::BIGINT AS customer_id,
       (j->>'$.store_id')::BIGINT AS store_id, j->>'$.date' AS date, (j->>'$.revenue')::DOUBLE AS revenue,
       j->>'$.channel' AS channel, (j->>'$.quantity')::BIGINT AS quantity
FROM o WHERE load_no < coalesce((SELECT load_no FROM bad), 1e9)
