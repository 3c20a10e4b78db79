-- Every sale with the current shelf price of its product in its store.
WITH v AS (SELECT DISTINCT * FROM price_changes WHERE version IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY version DESC, change_id DESC) = 1),
cur AS (SELECT product_id, store_id, price AS shelf_price, currency AS price_currency FROM w WHERE change_kind <> 'remove')
SELECT s.sale_id, s.product_id, s.store_id, s.revenue, cur.shelf_price, cur.price_currency
FROM sales_raw s LEFT JOIN cur USING (product_id, store_id)
