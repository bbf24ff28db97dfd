-- Hinge-loss weights (L2 0.01) after at most 10 gradient steps on web_spam (labels
-- 0 or 1, empty vectors kept); one row per feature index below num_features.
WITH wd AS (SELECT max(num_features) AS width FROM sparse_points WHERE dataset = 'web_spam'
), p AS (SELECT point_id, label, indices, "values" FROM sparse_points
  WHERE dataset = 'web_spam' AND label IN (0, 1)
), e AS (SELECT point_id, unnest(indices) AS j, unnest("values") AS x FROM p
), n AS (SELECT count(*) AS n FROM p
), w0 AS (SELECT range AS j, 0.0::DOUBLE AS w FROM wd, range(0, wd.width)
), m1 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w0 w USING (j) GROUP BY 1
), r1 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m1 m USING (point_id)
), g1 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r1 r USING (point_id), n GROUP BY e.j
), w1 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(1)) - (1 / sqrt(1)) * coalesce(g.g, 0) AS w
  FROM w0 w LEFT JOIN g1 g USING (j)
), m2 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w1 w USING (j) GROUP BY 1
), r2 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m2 m USING (point_id)
), g2 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r2 r USING (point_id), n GROUP BY e.j
), w2 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(2)) - (1 / sqrt(2)) * coalesce(g.g, 0) AS w
  FROM w1 w LEFT JOIN g2 g USING (j)
), m3 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w2 w USING (j) GROUP BY 1
), r3 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m3 m USING (point_id)
), g3 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r3 r USING (point_id), n GROUP BY e.j
), w3 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(3)) - (1 / sqrt(3)) * coalesce(g.g, 0) AS w
  FROM w2 w LEFT JOIN g3 g USING (j)
), m4 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w3 w USING (j) GROUP BY 1
), r4 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m4 m USING (point_id)
), g4 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r4 r USING (point_id), n GROUP BY e.j
), w4 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(4)) - (1 / sqrt(4)) * coalesce(g.g, 0) AS w
  FROM w3 w LEFT JOIN g4 g USING (j)
), m5 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w4 w USING (j) GROUP BY 1
), r5 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m5 m USING (point_id)
), g5 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r5 r USING (point_id), n GROUP BY e.j
), w5 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(5)) - (1 / sqrt(5)) * coalesce(g.g, 0) AS w
  FROM w4 w LEFT JOIN g5 g USING (j)
), m6 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w5 w USING (j) GROUP BY 1
), r6 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m6 m USING (point_id)
), g6 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r6 r USING (point_id), n GROUP BY e.j
), w6 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(6)) - (1 / sqrt(6)) * coalesce(g.g, 0) AS w
  FROM w5 w LEFT JOIN g6 g USING (j)
), m7 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w6 w USING (j) GROUP BY 1
), r7 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m7 m USING (point_id)
), g7 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r7 r USING (point_id), n GROUP BY e.j
), w7 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(7)) - (1 / sqrt(7)) * coalesce(g.g, 0) AS w
  FROM w6 w LEFT JOIN g7 g USING (j)
), m8 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w7 w USING (j) GROUP BY 1
), r8 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m8 m USING (point_id)
), g8 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r8 r USING (point_id), n GROUP BY e.j
), w8 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(8)) - (1 / sqrt(8)) * coalesce(g.g, 0) AS w
  FROM w7 w LEFT JOIN g8 g USING (j)
), m9 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w8 w USING (j) GROUP BY 1
), r9 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m9 m USING (point_id)
), g9 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r9 r USING (point_id), n GROUP BY e.j
), w9 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(9)) - (1 / sqrt(9)) * coalesce(g.g, 0) AS w
  FROM w8 w LEFT JOIN g9 g USING (j)
), m10 AS (SELECT e.point_id, sum(e.x * w.w) AS m FROM e JOIN w9 w USING (j) GROUP BY 1
), r10 AS (
  SELECT p.point_id, CASE WHEN (2 * p.label - 1) * coalesce(m.m, 0) < 1 THEN -(2 * p.label - 1) ELSE 0 END AS c
  FROM p LEFT JOIN m10 m USING (point_id)
), g10 AS (SELECT e.j, sum(r.c * e.x) / any_value(n.n) AS g FROM e JOIN r10 r USING (point_id), n GROUP BY e.j
), w10 AS (
  SELECT w.j, w.w * (1 - 0.01 / sqrt(10)) - (1 / sqrt(10)) * coalesce(g.g, 0) AS w
  FROM w9 w LEFT JOIN g10 g USING (j)
), conv AS (
  SELECT 2 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w2 a JOIN w1 b USING (j)
  UNION ALL
  SELECT 3 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w3 a JOIN w2 b USING (j)
  UNION ALL
  SELECT 4 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w4 a JOIN w3 b USING (j)
  UNION ALL
  SELECT 5 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w5 a JOIN w4 b USING (j)
  UNION ALL
  SELECT 6 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w6 a JOIN w5 b USING (j)
  UNION ALL
  SELECT 7 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w7 a JOIN w6 b USING (j)
  UNION ALL
  SELECT 8 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w8 a JOIN w7 b USING (j)
  UNION ALL
  SELECT 9 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w9 a JOIN w8 b USING (j)
  UNION ALL
  SELECT 10 AS t, sqrt(sum(power(a.w - b.w, 2))) < 0.001 * greatest(sqrt(sum(power(a.w, 2))), 1) AS ok FROM w10 a JOIN w9 b USING (j)
), stop AS (SELECT coalesce(min(t) FILTER (WHERE ok), 10) AS t FROM conv
), allw AS (
  SELECT 1 AS t, j, w FROM w1
  UNION ALL
  SELECT 2 AS t, j, w FROM w2
  UNION ALL
  SELECT 3 AS t, j, w FROM w3
  UNION ALL
  SELECT 4 AS t, j, w FROM w4
  UNION ALL
  SELECT 5 AS t, j, w FROM w5
  UNION ALL
  SELECT 6 AS t, j, w FROM w6
  UNION ALL
  SELECT 7 AS t, j, w FROM w7
  UNION ALL
  SELECT 8 AS t, j, w FROM w8
  UNION ALL
  SELECT 9 AS t, j, w FROM w9
  UNION ALL
  SELECT 10 AS t, j, w FROM w10
), wf AS (SELECT j, w FROM allw, stop WHERE allw.t = stop.t
)
SELECT wf.j::INTEGER AS feature_idx, wf.w AS weight, stop.t::INTEGER AS steps FROM wf, stop
