-- Usable ratings labelled train (< 6), validation (6, 7), unused (8) or test (9).
SELECT user_id, item_id, rating, ts, ts % 10 AS bucket,
       CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation'
            WHEN ts % 10 = 8 THEN 'unused' ELSE 'test' END AS split
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
