-- Repeated-pair RMSE on all four three-way splits, with usable and cold rows.
WITH l AS (
  SELECT CASE WHEN r.ts % 10 < 6 THEN 'train' WHEN r.ts % 10 <= 7 THEN 'validation'
              WHEN r.ts % 10 = 8 THEN 'unused' ELSE 'test' END AS split,
         r.user_id, r.item_id, r.rating,
         list_sum(list_transform(list_zip(u.features, v.features),
                                 lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS p,
         u.id IS NOT NULL AND v.id IS NOT NULL AS scored
  FROM ratings r
  LEFT JOIN user_factors u ON u.id = r.user_id
  LEFT JOIN item_factors v ON v.id = r.item_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
), p AS (
  SELECT split, user_id, item_id, scored, count(*) AS k, sum(power(rating - p, 2)) AS s
  FROM l GROUP BY ALL
), s(split) AS (VALUES ('train'), ('validation'), ('test'), ('unused'))
SELECT s.split, coalesce(sum(p.k), 0)::BIGINT AS rows,
       coalesce(sum(p.k) FILTER (WHERE NOT p.scored), 0)::BIGINT AS cold,
       sqrt(sum(p.k * p.s) FILTER (WHERE p.scored) / sum(p.k * p.k) FILTER (WHERE p.scored)) AS rmse
FROM s LEFT JOIN p USING (split) GROUP BY s.split
