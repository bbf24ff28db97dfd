-- Rows per split of the holdout and three-way schemes, with unusable rows.
WITH l AS (
  SELECT rating IS NOT NULL AND ts IS NOT NULL AS ok, ts % 10 AS b FROM ratings
), labels(scheme, split) AS (
  VALUES ('holdout', 'train'), ('holdout', 'test'), ('holdout', 'unusable'),
         ('three_way', 'train'), ('three_way', 'validation'), ('three_way', 'test'),
         ('three_way', 'unused'), ('three_way', 'unusable')
), tagged AS (
  SELECT 'holdout' AS scheme,
         CASE WHEN NOT ok THEN 'unusable' WHEN b < 7 THEN 'train' ELSE 'test' END AS split FROM l
  UNION ALL
  SELECT 'three_way',
         CASE WHEN NOT ok THEN 'unusable' WHEN b < 6 THEN 'train' WHEN b <= 7 THEN 'validation'
              WHEN b = 8 THEN 'unused' ELSE 'test' END FROM l
)
SELECT labels.scheme, labels.split, count(tagged.split)::BIGINT AS rows
FROM labels LEFT JOIN tagged USING (scheme, split)
GROUP BY labels.scheme, labels.split
