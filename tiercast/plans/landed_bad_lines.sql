-- Landed lines that are empty or not one complete JSON object, with the reason.
SELECT file_name, line_no, landed_at, body,
       CASE WHEN trim(body, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'empty' ELSE 'unparseable' END AS reason
FROM landed_records
WHERE trim(body, ' ' || chr(9) || chr(13) || chr(10)) = '' OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
