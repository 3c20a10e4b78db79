-- Product history (type 2), discarding changes not above their product's earlier loads.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
pb AS (SELECT product_id, load_no, max(struct_pack(u := updated_at, c := change_id)) AS m FROM v GROUP BY 1, 2),
pr AS (SELECT product_id, load_no,
              max(m) OVER (PARTITION BY product_id ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM pb),
acc AS (SELECT v.* FROM v JOIN pr USING (product_id, load_no)
        WHERE pr.prior IS NULL OR struct_pack(u := v.updated_at, c := v.change_id) > pr.prior),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, change_id) AS next_at FROM acc)
SELECT * EXCLUDE (updated_at, next_at), updated_at AS __start_at, next_at AS __end_at, next_at IS NULL AS __is_current
FROM h WHERE op <> 'delete'
