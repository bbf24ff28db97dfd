-- Per dense dataset: common width, usable points and each kind of fault.
WITH lens AS (
  SELECT dataset, len(features) AS l, count(*) AS c FROM dense_points
  WHERE features IS NOT NULL GROUP BY 1, 2
), wd AS (
  SELECT dataset, arg_max(l, c * 1000000 + l)::INTEGER AS width FROM lens GROUP BY dataset
), f AS (
  SELECT p.dataset, wd.width, p.label,
         p.label IS NULL AS null_label, p.features IS NULL AS null_features,
         p.features IS NOT NULL AND NOT coalesce(list_bool_and(list_transform(p.features,
             lambda v: v IS NOT NULL AND isfinite(v))), true) AS bad_element,
         p.features IS NOT NULL AND len(p.features) <> wd.width AS wrong_width
  FROM dense_points p LEFT JOIN wd USING (dataset)
), u AS (
  SELECT *, label IS NOT NULL AND isfinite(label) AND NOT null_features AND NOT bad_element
            AND NOT coalesce(wrong_width, true) AS usable FROM f
)
SELECT dataset, any_value(width) AS width, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE usable)::BIGINT AS usable,
       count(*) FILTER (WHERE null_label)::BIGINT AS null_label,
       count(*) FILTER (WHERE null_features)::BIGINT AS null_features,
       count(*) FILTER (WHERE bad_element)::BIGINT AS bad_element,
       count(*) FILTER (WHERE wrong_width)::BIGINT AS wrong_width,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE usable)), []) AS labels
FROM u GROUP BY dataset
