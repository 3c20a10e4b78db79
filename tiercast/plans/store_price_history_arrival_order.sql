-- Store price history (type 2) with version bounds, discarding late changes.
WITH v AS (SELECT DISTINCT * FROM price_changes WHERE version IS NOT NULL),
pb AS (SELECT product_id, store_id, load_no, max(struct_pack(u := version, c := change_id)) AS m FROM v GROUP BY 1, 2, 3),
pr AS (SELECT product_id, store_id, load_no,
              max(m) OVER (PARTITION BY product_id, store_id ORDER BY load_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM pb),
acc AS (SELECT v.* FROM v JOIN pr USING (product_id, store_id, load_no)
        WHERE pr.prior IS NULL OR struct_pack(u := v.version, c := v.change_id) > pr.prior),
h AS (SELECT *, lead(version) OVER (PARTITION BY product_id, store_id ORDER BY version, change_id) AS next_v FROM acc)
SELECT * EXCLUDE (version, next_v), version AS __start_at, next_v AS __end_at, next_v IS NULL AS __is_current
FROM h WHERE change_kind <> 'remove'
