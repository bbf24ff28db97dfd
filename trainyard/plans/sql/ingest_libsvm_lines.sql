-- Per LIBSVM dataset: lines, loaded (valid), skipped (blank or '#') and
-- quarantined (invalid) lines, and the largest one-based index of valid lines.
WITH t AS (
  SELECT dataset, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS txt
  FROM libsvm_lines
), k AS (
  SELECT *, list_filter(string_split(txt, ' '), lambda s: s <> '') AS tok FROM t
), p AS (
  SELECT *, tok[1] AS lab, list_transform(tok[2:], lambda s: string_split(s, ':')) AS parts FROM k
), q AS (
  SELECT *,
    list_transform(parts, lambda a: CASE WHEN regexp_full_match(a[1], '[+-]?[0-9]+')
                                    THEN TRY_CAST(a[1] AS INTEGER) END) AS idx,
    list_transform(parts, lambda a: coalesce(regexp_full_match(a[2], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*'), false)) AS vok
  FROM p
), s AS (
  SELECT *, CASE
    WHEN txt = '' OR starts_with(txt, '#') THEN 'skipped'
    WHEN NOT regexp_full_match(lab, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN 'invalid'
    WHEN len(list_filter(idx, lambda i: i IS NULL)) > 0 THEN 'invalid'
    WHEN NOT coalesce(list_bool_and(vok), true) THEN 'invalid'
    WHEN len(list_filter(idx, lambda i: i < 1)) > 0 THEN 'invalid'
    WHEN idx <> list_sort(list_distinct(idx)) THEN 'invalid'
    ELSE 'valid' END AS status
  FROM q
)
SELECT dataset, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE status = 'valid')::BIGINT AS loaded,
       count(*) FILTER (WHERE status = 'skipped')::BIGINT AS skipped,
       count(*) FILTER (WHERE status = 'invalid')::BIGINT AS quarantined,
       coalesce(max(list_max(idx)) FILTER (WHERE status = 'valid'), 0)::INTEGER AS num_features
FROM s GROUP BY dataset
