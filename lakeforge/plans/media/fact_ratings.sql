-- One row per rating with its day.
SELECT id AS rating_id, user_id, content_id, CAST(rating_date AS DATE) AS rating_date,
       rating AS rating_value FROM ratings
