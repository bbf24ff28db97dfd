-- Do the ten best titles unseen in train include those that users liked in test?
WITH usable AS (
    SELECT user_id, item_id, rating, ts % 10 < 7 AS train FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
),
seen AS (SELECT DISTINCT user_id, item_id FROM usable WHERE train),
liked AS (
    SELECT DISTINCT user_id, item_id FROM usable t
    WHERE NOT train AND isfinite(rating) AND rating >= 4 AND user_id IN (SELECT id FROM user_factors)
      AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = t.user_id AND s.item_id = t.item_id)
),
scored AS (
    SELECT u.id AS user_id, i.id AS item_id,
           round(list_inner_product(u.features::DOUBLE[], i.features::DOUBLE[]), 6) AS score
    FROM user_factors u CROSS JOIN item_factors i
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.id AND s.item_id = i.id)
),
best AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
    FROM scored QUALIFY rank <= 10
),
per_user AS (
    SELECT user_id, count(*) AS liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM liked LEFT JOIN best USING (user_id, item_id) GROUP BY user_id
)
SELECT count(*) AS users, coalesce(sum(liked), 0)::BIGINT AS liked, coalesce(sum(hits), 0)::BIGINT AS hits,
       avg(hits / 10) AS precision, avg(hits / liked) AS recall,
       avg(gain / list_sum([1 / log2(i + 1) FOR i IN range(1, least(liked, 10) + 1)])) AS ndcg
FROM per_user
