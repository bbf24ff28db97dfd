-- Points, positives and null labels per dataset and keyed split.
WITH p AS (
  SELECT point_id, dataset, label FROM dense_points
  UNION ALL SELECT point_id, dataset, label FROM sparse_points
), s AS (
  SELECT dataset, label,
         CASE WHEN ('0x' || substr(md5('11:' || point_id), 1, 8))::BIGINT / 4294967296 < 0.6
              THEN 'train' ELSE 'test' END AS split
  FROM p
)
SELECT dataset, split, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS null_labels
FROM s GROUP BY dataset, split
