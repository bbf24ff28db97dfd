-- Raw margin w.x of every dense point under its dataset's single-vector model;
-- null when the features are missing, of another width, or not all finite.
WITH w AS (
  SELECT model, feature_idx, weight FROM linear_weights
  WHERE class_id = 0 AND model IN ('energy_use', 'churn_flags')
), d AS (
  SELECT model, max(feature_idx) + 1 AS width FROM w GROUP BY model
), p AS (
  SELECT x.point_id, x.dataset, x.label, x.features, d.width,
         x.features IS NOT NULL AND len(x.features) = d.width
         AND list_bool_and(list_transform(x.features, lambda v: v IS NOT NULL AND isfinite(v))) AS good
  FROM dense_points x JOIN d ON d.model = x.dataset
), m AS (
  SELECT p.point_id, sum(p.features[w.feature_idx + 1] * w.weight) AS margin
  FROM p JOIN w ON w.model = p.dataset WHERE p.good GROUP BY p.point_id
)
SELECT p.point_id, p.dataset, p.label, CASE WHEN p.good THEN coalesce(m.margin, 0.0) END AS margin
FROM p LEFT JOIN m USING (point_id)
