-- Usable ratings whose user and title both have factors, with the dot product
-- of the two vectors (each value widened to double).
SELECT r.user_id, r.item_id, r.rating, r.ts,
       list_sum(list_transform(list_zip(u.features, v.features),
                               lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) AS prediction
FROM ratings r
JOIN user_factors u ON u.id = r.user_id
JOIN item_factors v ON v.id = r.item_id
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
