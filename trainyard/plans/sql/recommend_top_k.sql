-- The ten best unrated titles of every user of the given factors.
WITH scored AS (
    SELECT u.id AS user_id, i.id AS item_id,
           round(list_inner_product(u.features::DOUBLE[], i.features::DOUBLE[]), 6) AS score
    FROM user_factors u CROSS JOIN item_factors i
    WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.item_id = i.id)
)
SELECT user_id, row_number() OVER best AS rank, item_id, score
FROM scored
WINDOW best AS (PARTITION BY user_id ORDER BY score DESC, item_id)
QUALIFY rank <= 10
