-- Every rating with the last digit of its timestamp, truncated toward zero.
SELECT user_id, item_id, rating, ts, ts % 10 AS bucket FROM ratings
