-- Landed lines holding one complete JSON object, parsed under the declared sale schema.
WITH good AS (
  SELECT file_name, line_no, landed_at, body FROM landed_records
  WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT file_name, line_no, landed_at,
       CASE WHEN json_type(body, '$.sale_id') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.sale_id' AS BIGINT) END AS sale_id,
       CASE WHEN json_type(body, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.customer_id' AS BIGINT) END AS customer_id,
       CASE WHEN json_type(body, '$.store_id') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.store_id' AS BIGINT) END AS store_id,
       CASE WHEN json_type(body, '$.date') = 'VARCHAR' THEN body->>'$.date' END AS date,
       CASE WHEN json_type(body, '$.revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(body->>'$.revenue' AS DOUBLE) END AS revenue,
       CASE WHEN json_type(body, '$.channel') = 'VARCHAR' THEN body->>'$.channel' END AS channel,
       CASE WHEN json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(body, '$.coupon') = 'OBJECT' THEN struct_pack(
         code := CASE WHEN json_type(body, '$.coupon.code') = 'VARCHAR' THEN body->>'$.coupon.code' END,
         pct := CASE WHEN json_type(body, '$.coupon.pct') IN ('BIGINT', 'UBIGINT') THEN CAST(body->>'$.coupon.pct' AS INTEGER) END) END AS coupon
FROM good
