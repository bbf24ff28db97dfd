-- Usable ratings (value and timestamp present): rows, distinct users and titles,
-- plus unusable rows, out-of-range values and exact copies.
WITH u AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)
SELECT (SELECT count(*) FROM u) AS num_ratings,
       (SELECT count(DISTINCT user_id) FROM u) AS num_users,
       (SELECT count(DISTINCT item_id) FROM u) AS num_items,
       (SELECT count(*) FROM ratings WHERE rating IS NULL OR ts IS NULL) AS unusable_rows,
       (SELECT count(*) FROM u WHERE isnan(rating) OR rating < 0.5 OR rating > 5) AS out_of_range,
       (SELECT count(*) FROM u)
         - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM u)) AS exact_copies
