-- Store price changes arriving with a sequence not above their key's earlier loads.
WITH v AS (SELECT DISTINCT * FROM price_changes WHERE version IS NOT NULL),
pb AS (SELECT product_id, store_id, load_no, max(struct_pack(u := version, c := change_id)) AS m FROM v GROUP BY 1, 2, 3),
pr AS (SELECT product_id, store_id, load_no,
              max(m) OVER (PARTITION BY product_id, store_id ORDER BY load_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM pb)
SELECT v.change_id, v.load_no, v.product_id, v.store_id, v.version, pr.prior.u AS max_prior_version
FROM v JOIN pr USING (product_id, store_id, load_no)
WHERE pr.prior IS NOT NULL AND struct_pack(u := v.version, c := v.change_id) <= pr.prior
