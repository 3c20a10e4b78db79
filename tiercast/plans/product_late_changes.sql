-- Product changes arriving with a sequence not above their product's earlier loads.
WITH v AS (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
pb AS (SELECT product_id, load_no, max(struct_pack(u := updated_at, c := change_id)) AS m FROM v GROUP BY 1, 2),
pr AS (SELECT product_id, load_no,
              max(m) OVER (PARTITION BY product_id ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
       FROM pb)
SELECT v.change_id, v.load_no, v.product_id, v.updated_at, pr.prior.u AS max_prior_updated_at
FROM v JOIN pr USING (product_id, load_no)
WHERE pr.prior IS NOT NULL AND struct_pack(u := v.updated_at, c := v.change_id) <= pr.prior
