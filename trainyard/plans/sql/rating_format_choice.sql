-- Per dataset: the file its reader takes, the separator, whether that file has
-- lines, and how many lines sit in the other file.
WITH d AS (
  SELECT dataset, CASE WHEN contains(dataset, '1m') THEN 'ratings.dat' ELSE 'ratings.csv' END AS f,
         file FROM rating_lines
)
SELECT dataset, any_value(f) AS file,
       CASE WHEN any_value(f) = 'ratings.dat' THEN '::' ELSE ',' END AS separator,
       count(*) FILTER (WHERE file = f) > 0 AS has_file,
       count(*) FILTER (WHERE file <> f)::BIGINT AS ignored_lines
FROM d GROUP BY dataset
