-- Seeded hash split (seed 11, weights 0.6 / 0.4) of every dense and sparse point.
WITH p AS (
  SELECT point_id, dataset, 'dense' AS source FROM dense_points
  UNION ALL SELECT point_id, dataset, 'sparse' FROM sparse_points
)
SELECT point_id, dataset, source,
       CASE WHEN ('0x' || substr(md5('11:' || point_id), 1, 8))::BIGINT / 4294967296 < 0.6
            THEN 'train' ELSE 'test' END AS split
FROM p
