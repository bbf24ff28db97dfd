-- Per holdout split: usable rows scored by the factor tables, and rows whose
-- user, title or both lack factors.
WITH l AS (
  SELECT CASE WHEN r.ts % 10 < 7 THEN 'train' ELSE 'test' END AS split,
         u.id IS NOT NULL AS hu, v.id IS NOT NULL AS hv
  FROM ratings r
  LEFT JOIN user_factors u ON u.id = r.user_id
  LEFT JOIN item_factors v ON v.id = r.item_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
), s(split) AS (VALUES ('train'), ('test'))
SELECT s.split,
       count(l.split) FILTER (WHERE hu AND hv)::BIGINT AS scored,
       count(l.split) FILTER (WHERE NOT hu AND hv)::BIGINT AS cold_user,
       count(l.split) FILTER (WHERE hu AND NOT hv)::BIGINT AS cold_item,
       count(l.split) FILTER (WHERE NOT hu AND NOT hv)::BIGINT AS cold_both
FROM s LEFT JOIN l USING (split) GROUP BY s.split
