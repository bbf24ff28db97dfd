-- The default dense dataset (soil_moisture) parsed: label, features, feature count.
WITH f AS (
  SELECT line_id, string_split(line, ',') AS pc FROM point_lines WHERE dataset = 'soil_moisture'
), t AS (
  SELECT line_id, pc[1] AS lt, string_split(regexp_replace(pc[2], ' +$', ''), ' ') AS tok FROM f
)
SELECT line_id, TRY_CAST(trim(lt) AS DOUBLE) AS label,
       list_transform(tok, lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS features,
       len(tok)::INTEGER AS num_features
FROM t
