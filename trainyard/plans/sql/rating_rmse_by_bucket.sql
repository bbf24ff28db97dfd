-- Per timestamp bucket: usable rows, scored rows, mean rating and repeated-pair RMSE.
WITH l AS (
  SELECT r.ts % 10 AS bucket, r.user_id, r.item_id, r.rating,
         list_sum(list_transform(list_zip(u.features, v.features),
                                 lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS p,
         u.id IS NOT NULL AND v.id IS NOT NULL AS scored
  FROM ratings r
  LEFT JOIN user_factors u ON u.id = r.user_id
  LEFT JOIN item_factors v ON v.id = r.item_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
), p AS (
  SELECT bucket, user_id, item_id, scored, count(*) AS k, sum(rating) AS sr,
         sum(power(rating - p, 2)) AS s
  FROM l GROUP BY ALL
)
SELECT bucket::BIGINT AS bucket, sum(k)::BIGINT AS rows,
       coalesce(sum(k) FILTER (WHERE scored), 0)::BIGINT AS scored,
       sum(sr) / sum(k) AS mean_rating,
       sqrt(sum(k * s) FILTER (WHERE scored) / sum(k * k) FILTER (WHERE scored)) AS rmse
FROM p GROUP BY bucket
