-- Daily marked-up revenue and line counts over the landed JSON sale lines.
WITH good AS (
  SELECT body FROM landed_records WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT CASE WHEN json_type(body, '$.date') = 'VARCHAR' THEN body->>'$.date' END AS date,
         CASE WHEN json_type(body, '$.revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body->>'$.revenue' AS DOUBLE) END AS revenue
  FROM good)
SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(date, '%m-%d-%Y') AS DATE) END AS date,
       sum(revenue * 1.05) AS total_revenue, count(*) AS n_lines
FROM f GROUP BY 1
