-- Shelf price per product and store from the changes effective by 2024-01-01 00:00:00.
WITH v AS (SELECT DISTINCT * FROM price_changes
           WHERE version IS NOT NULL AND effective_at <= TIMESTAMP '2024-01-01 00:00:00'),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY product_id, store_id ORDER BY version DESC, change_id DESC) = 1)
SELECT product_id, store_id, change_id, price, currency, effective_at FROM w WHERE change_kind <> 'remove'
