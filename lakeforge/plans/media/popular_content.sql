-- Titles whose session-by-rating join count reaches 1000, with the true session count.
WITH s AS (SELECT content_id, count(*) AS n, avg(completion_rate) AS comp
           FROM viewing_sessions GROUP BY content_id),
r AS (SELECT content_id, count(*) AS n, avg(rating) AS avg_r FROM ratings GROUP BY content_id)
SELECT c.id AS content_id, c.title, c.content_type, c.genre,
       CAST(coalesce(s.n, 0) * greatest(coalesce(r.n, 0), 1) AS BIGINT) AS view_count,
       CAST(coalesce(s.n, 0) AS BIGINT) AS session_count,
       CAST(s.comp AS DOUBLE) AS avg_completion, CAST(r.avg_r AS DOUBLE) AS avg_rating
FROM content c LEFT JOIN s ON s.content_id = c.id LEFT JOIN r ON r.content_id = c.id
WHERE coalesce(s.n, 0) * greatest(coalesce(r.n, 0), 1) >= 1000
ORDER BY view_count DESC, content_id
