-- Most recently updated contact of each customer.
SELECT customer_id, contact_id, email, updated_at FROM contacts
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, contact_id DESC) = 1
