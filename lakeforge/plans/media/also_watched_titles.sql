-- Titles by shared audience: viewers of both over viewers of either, the ten highest per title.
WITH seen AS (
    SELECT DISTINCT user_id, content_id FROM viewing_sessions
    WHERE session_start >= TIMESTAMP '2024-01-06' AND duration_seconds > 0
      AND user_id IS NOT NULL AND content_id IN (SELECT id FROM content)),
viewers AS (SELECT content_id, count(*) AS n FROM seen GROUP BY 1),
pairs AS (
    SELECT a.content_id, b.content_id AS similar_content_id, count(*) AS shared_viewers
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY 1, 2),
scored AS (
    SELECT p.*, shared_viewers / CAST(v.n + w.n - shared_viewers AS DOUBLE) AS similarity
    FROM pairs p JOIN viewers v USING (content_id) JOIN viewers w ON w.content_id = p.similar_content_id)
SELECT content_id, CAST(row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, similar_content_id) AS INTEGER) AS rank,
       similar_content_id, shared_viewers, similarity
FROM scored QUALIFY rank <= 10
