-- Repeated-pair RMSE per holdout split: pairs with k scored rows and squared-error
-- sum s give sqrt(sum(k*s) / sum(k*k)).
WITH p AS (
  SELECT CASE WHEN r.ts % 10 < 7 THEN 'train' ELSE 'test' END AS split, r.user_id, r.item_id,
         count(*) AS k,
         sum(power(r.rating - list_sum(list_transform(list_zip(u.features, v.features),
                                       lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 2)) AS s
  FROM ratings r
  JOIN user_factors u ON u.id = r.user_id
  JOIN item_factors v ON v.id = r.item_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
  GROUP BY ALL
), s(split) AS (VALUES ('train'), ('test'))
SELECT s.split, coalesce(sum(p.k), 0)::BIGINT AS rows, count(p.k)::BIGINT AS pairs,
       sqrt(sum(p.k * p.s) / sum(p.k * p.k)) AS rmse
FROM s LEFT JOIN p USING (split) GROUP BY s.split
