-- Per (dataset, file): line counts by validity, blank lines, distinct ids and the
-- timestamp range of valid lines.
WITH f AS (
  SELECT dataset, file, line,
         file = CASE WHEN contains(dataset, '1m') THEN 'ratings.dat' ELSE 'ratings.csv' END AS chosen,
         string_split(line, CASE WHEN file = 'ratings.dat' THEN '::' ELSE ',' END) AS p
  FROM rating_lines
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS u,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS i,
    regexp_full_match(p[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') AS r_ok,
    CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS t
  FROM f
), v AS (
  SELECT *, line <> '' AND len(p) >= 4 AND u IS NOT NULL AND i IS NOT NULL AND r_ok
            AND t IS NOT NULL AS ok
  FROM c
)
SELECT dataset, file, any_value(chosen) AS chosen, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE ok)::BIGINT AS valid, count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid,
       count(*) FILTER (WHERE line = '')::BIGINT AS blank,
       count(DISTINCT u) FILTER (WHERE ok)::BIGINT AS users,
       count(DISTINCT i) FILTER (WHERE ok)::BIGINT AS items,
       min(t) FILTER (WHERE ok) AS min_ts, max(t) FILTER (WHERE ok) AS max_ts
FROM v GROUP BY dataset, file
