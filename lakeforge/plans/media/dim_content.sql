-- Content dimension: raw catalogue, cleaned sessions, raw ratings, zero-filled.
WITH s AS (
    SELECT content_id, count(*) AS n, count(DISTINCT user_id) AS viewers,
           sum(duration_seconds) AS secs, avg(completion_rate) AS comp
    FROM viewing_sessions
    WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0
    GROUP BY content_id),
r AS (
    SELECT content_id, count(*) AS n, avg(rating) AS avg_r,
           count(*) FILTER (WHERE rating = 5) AS five
    FROM ratings GROUP BY content_id)
SELECT c.id AS content_key, title, content_type, genre, subgenre, description,
       release_year, duration_minutes, director, main_actor, imdb_rating, content_rating,
       is_original, added_date, available_countries, tags,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_viewing_sessions,
       CAST(coalesce(s.viewers, 0) AS BIGINT) AS unique_viewers,
       CAST(coalesce(s.secs, 0) AS BIGINT) AS total_watch_time_seconds,
       CAST(coalesce(s.comp, 0) AS DOUBLE) AS avg_completion_rate,
       CAST(coalesce(r.n, 0) AS BIGINT) AS total_ratings,
       CAST(coalesce(r.avg_r, 0) AS DOUBLE) AS avg_rating,
       CAST(coalesce(r.five, 0) AS BIGINT) AS five_star_ratings,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM content c LEFT JOIN s ON s.content_id = c.id LEFT JOIN r ON r.content_id = c.id
