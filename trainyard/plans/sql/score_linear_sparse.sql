-- Raw margin of every sparse point of web_spam over its non-zero entries.
WITH w AS (
  SELECT feature_idx, weight FROM linear_weights WHERE class_id = 0 AND model = 'web_spam'
), p AS (
  SELECT point_id, dataset, label, indices, "values" FROM sparse_points WHERE dataset = 'web_spam'
), e AS (
  SELECT point_id, unnest(indices) AS i, unnest("values") AS v FROM p
), m AS (
  SELECT e.point_id, sum(e.v * w.weight) AS margin FROM e JOIN w ON w.feature_idx = e.i GROUP BY 1
)
SELECT p.point_id, p.dataset, p.label, len(p.indices)::INTEGER AS nnz,
       coalesce(m.margin, 0.0) AS margin
FROM p LEFT JOIN m USING (point_id)
