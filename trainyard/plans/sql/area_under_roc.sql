-- Exact ROC area of raw margins (ties count half) for each binary model.
WITH w AS (
  SELECT model, class_id, feature_idx, weight FROM linear_weights
), dw AS (
  SELECT model, max(feature_idx) + 1 AS width FROM w GROUP BY model
), dp AS (
  SELECT x.point_id, x.dataset, x.label, x.features,
         x.features IS NOT NULL AND len(x.features) = dw.width
         AND list_bool_and(list_transform(x.features, lambda v: v IS NOT NULL AND isfinite(v))) AS good
  FROM dense_points x JOIN dw ON dw.model = x.dataset
  WHERE x.dataset IN ('energy_use', 'churn_flags', 'grade_bands')
), classes AS (
  SELECT DISTINCT model, class_id FROM w
), dm AS (
  SELECT 'dense' AS source, dp.point_id, dp.dataset, dp.label, c.class_id,
         CASE WHEN dp.good THEN coalesce((
           SELECT sum(dp.features[w.feature_idx + 1] * w.weight) FROM w
           WHERE w.model = dp.dataset AND w.class_id = c.class_id), 0.0) END AS margin
  FROM dp JOIN classes c ON c.model = dp.dataset
), sp AS (
  SELECT point_id, dataset, label, indices, "values" FROM sparse_points
  WHERE dataset IN ('web_spam', 'forum_topics')
), se AS (
  SELECT point_id, dataset, unnest(indices) AS i, unnest("values") AS v FROM sp
), sm0 AS (
  SELECT se.point_id, w.class_id, sum(se.v * w.weight) AS margin
  FROM se JOIN w ON w.model = se.dataset AND w.feature_idx = se.i GROUP BY 1, 2
), sm AS (
  SELECT 'sparse' AS source, sp.point_id, sp.dataset, sp.label, c.class_id,
         coalesce(sm0.margin, 0.0) AS margin
  FROM sp JOIN classes c ON c.model = sp.dataset
  LEFT JOIN sm0 ON sm0.point_id = sp.point_id AND sm0.class_id = c.class_id
), allm AS (SELECT * FROM dm UNION ALL SELECT * FROM sm
), bin AS (
  SELECT source, point_id, dataset, label, margin,
         CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
  FROM allm WHERE dataset IN ('churn_flags', 'web_spam')
), multi AS (
  SELECT source, point_id, dataset, any_value(label) AS label,
         list_prepend(0.0, list(margin ORDER BY class_id)) AS ms,
         bool_or(margin IS NULL) AS has_null
  FROM allm WHERE dataset IN ('grade_bands', 'forum_topics') GROUP BY 1, 2, 3
), mpred AS (
  SELECT source, point_id, dataset, label,
         CASE WHEN has_null THEN NULL ELSE (list_position(ms, list_max(ms)) - 1)::DOUBLE END AS prediction,
         CASE WHEN has_null THEN NULL ELSE list_max(ms) END AS score
  FROM multi
), s AS (
  SELECT dataset, margin, label FROM bin WHERE margin IS NOT NULL AND label IN (0, 1)
), g AS (
  SELECT dataset, margin, count(*) FILTER (WHERE label = 1) AS p,
         count(*) FILTER (WHERE label = 0) AS n FROM s GROUP BY 1, 2
), c AS (
  SELECT dataset, p, n, coalesce(sum(n) OVER (PARTITION BY dataset ORDER BY margin
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
)
SELECT dataset, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(n) = 0 THEN 1.0 WHEN sum(p) = 0 THEN 0.0
            ELSE sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY dataset
