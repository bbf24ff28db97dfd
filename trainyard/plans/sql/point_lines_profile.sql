-- Per dense text dataset: valid and invalid lines, distinct widths, whether a
-- training job can run, and valid lines holding a NaN or infinite number.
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
), w AS (
  SELECT *, ok AND (NOT isfinite(TRY_CAST(trim(lt) AS DOUBLE))
                    OR len(list_filter(tok, lambda t: NOT isfinite(TRY_CAST(trim(t) AS DOUBLE)))) > 0)
         AS nonfinite_text
  FROM v
)
SELECT dataset, count(*)::BIGINT AS lines, count(*) FILTER (WHERE ok)::BIGINT AS valid,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS invalid,
       coalesce(list_sort(list(DISTINCT len(tok)::INTEGER) FILTER (WHERE ok)), []) AS widths,
       count(*) FILTER (WHERE NOT ok) = 0 AND count(*) FILTER (WHERE ok) > 0
         AND len(coalesce(list(DISTINCT len(tok)) FILTER (WHERE ok), [])) = 1 AS trainable,
       count(*) FILTER (WHERE nonfinite_text)::BIGINT AS nan_lines
FROM w GROUP BY dataset
