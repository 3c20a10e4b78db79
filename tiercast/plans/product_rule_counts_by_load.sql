-- Pass and fail counts per load for the product feed's key and sequence rules.
SELECT 'product_changes' AS dataset, load_no, 'valid_product_id' AS rule, 'fail' AS action,
       CAST(count_if(product_id IS NOT NULL) AS BIGINT) AS passed,
       CAST(count_if(product_id IS NULL) AS BIGINT) AS failed
FROM product_changes GROUP BY load_no
UNION ALL
SELECT 'product_changes', load_no, 'valid_timestamp', 'fail',
       CAST(count_if(updated_at IS NOT NULL) AS BIGINT), CAST(count_if(updated_at IS NULL) AS BIGINT)
FROM product_changes GROUP BY load_no
