-- The default LIBSVM dataset (tiny_bin) parsed: zero-based indices, values, and
-- the dataset width (largest one-based index).
WITH t AS (
  SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS txt
  FROM libsvm_lines WHERE dataset = 'tiny_bin'
), k AS (
  SELECT line_id, list_filter(string_split(txt, ' '), lambda s: s <> '') AS tok FROM t
  WHERE txt <> '' AND NOT starts_with(txt, '#')
), p AS (
  SELECT line_id, TRY_CAST(tok[1] AS DOUBLE) AS label,
         list_transform(tok[2:], lambda s: TRY_CAST(string_split(s, ':')[1] AS INTEGER) - 1) AS indices,
         list_transform(tok[2:], lambda s: TRY_CAST(trim(string_split(s, ':')[2]) AS DOUBLE)) AS "values"
  FROM k
)
SELECT line_id, label, indices, "values",
       (max(list_max(indices)) OVER () + 1)::INTEGER AS num_features
FROM p
