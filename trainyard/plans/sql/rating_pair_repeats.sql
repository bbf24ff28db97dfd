-- Number of (user, title) pairs rated exactly k times among usable ratings.
WITH p AS (
  SELECT user_id, item_id, count(*) AS k FROM ratings
  WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, item_id
)
SELECT k::BIGINT AS k, count(*)::BIGINT AS pairs, (k * count(*))::BIGINT AS rows,
       count(*) FILTER (WHERE user_id = 0)::BIGINT AS guest_pairs
FROM p GROUP BY k
