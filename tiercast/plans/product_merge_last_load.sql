-- Per product, its newest change within the last load where it appears.
SELECT * FROM product_changes WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY load_no DESC, updated_at DESC NULLS LAST, change_id DESC) = 1
