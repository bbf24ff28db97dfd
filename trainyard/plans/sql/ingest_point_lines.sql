-- Per dense text dataset: lines, loaded (valid) and quarantined lines, and the
-- distinct feature counts of loaded lines.
WITH f AS (
  SELECT dataset, line, string_split(line, ',') AS pc FROM point_lines
), g AS (
  SELECT *, pc[1] AS lt, pc[2] AS ft, regexp_replace(pc[2], ' +$', '') AS tr FROM f
), h AS (
  SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE string_split(tr, ' ') END AS tok FROM g
), v AS (
  SELECT *, line <> '' AND len(pc) >= 2
    AND regexp_full_match(lt, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*')
    AND ft <> ''
    AND coalesce(list_bool_and(list_transform(tok, lambda t: regexp_full_match(t, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*'))), true) AS ok
  FROM h
)
SELECT dataset, count(*)::BIGINT AS lines, count(*) FILTER (WHERE ok)::BIGINT AS loaded,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS quarantined,
       coalesce(list_sort(list(DISTINCT len(tok)::INTEGER) FILTER (WHERE ok)), []) AS widths
FROM v GROUP BY dataset
