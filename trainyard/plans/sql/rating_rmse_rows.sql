-- Ordinary RMSE per holdout split over scored rows.
WITH e AS (
  SELECT CASE WHEN r.ts % 10 < 7 THEN 'train' ELSE 'test' END AS split,
         power(r.rating - list_sum(list_transform(list_zip(u.features, v.features),
                                   lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), 2) AS se
  FROM ratings r
  JOIN user_factors u ON u.id = r.user_id
  JOIN item_factors v ON v.id = r.item_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
), s(split) AS (VALUES ('train'), ('test'))
SELECT s.split, count(e.se)::BIGINT AS rows, sqrt(avg(e.se)) AS rmse
FROM s LEFT JOIN e USING (split) GROUP BY s.split
