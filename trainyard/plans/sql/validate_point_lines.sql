-- Every dense text line: label before the first comma, features up to any second
-- comma split on single spaces (trailing spaces dropped), all decimal numbers.
WITH f AS (
  SELECT line_id, dataset, line, string_split(line, ',') AS pc FROM point_lines
), g AS (
  SELECT *, pc[1] AS lt, pc[2] AS ft, regexp_replace(pc[2], ' +$', '') AS tr FROM f
), h AS (
  SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE string_split(tr, ' ') END AS tok FROM g
), r AS (
  SELECT *, CASE
    WHEN line = '' THEN 'blank line'
    WHEN len(pc) < 2 THEN 'no features part'
    WHEN NOT regexp_full_match(lt, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN 'bad label'
    WHEN ft = '' THEN 'empty features part'
    WHEN NOT list_bool_and(list_transform(tok, lambda t: regexp_full_match(t, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*'))) THEN 'bad feature value'
  END AS reason FROM h
)
SELECT line_id, dataset, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN len(tok)::INTEGER END AS num_features, reason
FROM r
