-- Typed ratings of the default dataset (shorts-100k reads ratings.csv, split on ',').
WITH f AS (
  SELECT line_id, string_split(line, ',') AS p FROM rating_lines
  WHERE dataset = 'shorts-100k' AND file = 'ratings.csv'
)
SELECT line_id, p[1]::INTEGER AS user_id, p[2]::INTEGER AS item_id,
       TRY_CAST(trim(p[3]) AS DOUBLE) AS rating, p[4]::BIGINT AS ts, p[4]::BIGINT % 10 AS bucket
FROM f
