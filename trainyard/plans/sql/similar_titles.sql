-- The ten titles with the most similar vectors, by cosine, for every title.
WITH titles AS (
    SELECT id, features::DOUBLE[] AS v
    FROM item_factors
    WHERE list_inner_product(features::DOUBLE[], features::DOUBLE[]) > 0
),
scored AS (
    SELECT a.id AS item_id, b.id AS similar_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
    FROM titles a JOIN titles b ON a.id <> b.id
)
SELECT item_id, row_number() OVER best AS rank, similar_id, similarity
FROM scored
WINDOW best AS (PARTITION BY item_id ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
