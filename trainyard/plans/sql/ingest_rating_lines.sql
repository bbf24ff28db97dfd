-- Per dataset: lines of its chosen file, lines that load (valid) and lines
-- quarantined (everything else, blank lines included).
WITH f AS (
  SELECT dataset, file, line, string_split(line, CASE WHEN file = 'ratings.dat' THEN '::' ELSE ',' END) AS p
  FROM rating_lines
  WHERE file = CASE WHEN contains(dataset, '1m') THEN 'ratings.dat' ELSE 'ratings.csv' END
), v AS (
  SELECT dataset, file, line <> '' AND len(p) >= 4
    AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[3], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
    AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL AS ok
  FROM f
)
SELECT dataset, any_value(file) AS file, count(*)::BIGINT AS lines_read,
       count(*) FILTER (WHERE ok)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS lines_quarantined
FROM v GROUP BY dataset
