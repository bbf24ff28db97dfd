-- Usable ratings labelled train (bucket below 7) or test.
SELECT user_id, item_id, rating, ts, ts % 10 AS bucket,
       CASE WHEN ts % 10 < 7 THEN 'train' ELSE 'test' END AS split
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
