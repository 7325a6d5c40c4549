-- The ten most-viewed titles.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, c.id) AS INTEGER) AS rank,
       c.id AS content_id, c.title, c.content_type, c.genre,
       CAST(count(*) AS BIGINT) AS view_count, CAST(avg(s.completion_rate) AS DOUBLE) AS avg_completion
FROM viewing_sessions s JOIN content c ON c.id = s.content_id
GROUP BY c.id, c.title, c.content_type, c.genre
ORDER BY view_count DESC, content_id LIMIT 10
