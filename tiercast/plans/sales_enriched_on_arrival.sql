-- Every delivered sale with the product state known when its load arrived.
WITH k AS (SELECT DISTINCT product_id, load_no FROM sales_raw),
p AS (
  SELECT k.product_id, k.load_no, c.op, c.product_name, c.category, c.price
  FROM k JOIN product_changes c ON c.product_id = k.product_id AND c.load_no <= k.load_no
  WHERE c.updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k.product_id, k.load_no ORDER BY c.updated_at DESC, c.change_id DESC) = 1)
SELECT s.sale_id, s.product_id, s.revenue, s.ingested_at, s.load_no, p.product_name, p.category, p.price AS list_price
FROM sales_raw s LEFT JOIN p ON p.product_id = s.product_id AND p.load_no = s.load_no AND p.op <> 'delete'
