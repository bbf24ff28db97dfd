-- Every rating line: whether its dataset's reader takes its file ('1m' in the name
-- selects ratings.dat), and whether it parses under its own file's separator.
WITH f AS (
  SELECT line_id, dataset, file, line,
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
), r AS (
  SELECT *, CASE WHEN line = '' THEN 'blank line'
                 WHEN len(p) < 4 THEN 'fewer than four fields'
                 WHEN u IS NULL THEN 'bad user id'
                 WHEN i IS NULL THEN 'bad item id'
                 WHEN NOT r_ok THEN 'bad rating'
                 WHEN t IS NULL THEN 'bad timestamp' END AS reason
  FROM c
)
SELECT line_id, dataset, file, chosen, reason IS NULL AS valid, reason FROM r
