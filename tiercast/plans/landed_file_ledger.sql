WITH l AS (SELECT *, row_number() OVER (PARTITION BY file_name, landed_at ORDER BY line_no) AS n,
                  json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS good FROM landed_records),
r AS (SELECT *, CASE WHEN good THEN body END AS record FROM l),
f AS (SELECT file_name, landed_at, count(*) AS n_lines, count_if(good) AS n_records, min(n) FILTER (NOT coalesce(good, false)) AS first_bad_line,
             sum((record->>'$.revenue')::DOUBLE) FILTER (json_type(record, '$.revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT')) AS total_revenue,
             string_agg(body, chr(10) ORDER BY n) AS content
      FROM r GROUP BY file_name, landed_at)
SELECT file_name, landed_at, n_lines, n_records::BIGINT AS n_records, first_bad_line, total_revenue,
       row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) = 1 AS ingested
FROM f
