-- Rows and distinct (user, title) pairs written per holdout split: every usable
-- rating whose user and title have factors.
SELECT CASE WHEN r.ts % 10 < 7 THEN 'train' ELSE 'test' END AS split,
       count(*)::BIGINT AS rows_written,
       count(DISTINCT (r.user_id, r.item_id))::BIGINT AS pairs
FROM ratings r
JOIN user_factors u ON u.id = r.user_id
JOIN item_factors v ON v.id = r.item_id
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY 1
