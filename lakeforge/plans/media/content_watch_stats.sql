-- Watch statistics per watched title over cleaned sessions.
SELECT c.id AS content_id, c.title, c.content_type, c.genre,
       CAST(count(*) AS BIGINT) AS total_sessions,
       CAST(count(DISTINCT s.user_id) AS BIGINT) AS unique_viewers,
       CAST(sum(s.duration_seconds) AS BIGINT) AS total_watch_time_seconds,
       CAST(avg(s.completion_rate) AS DOUBLE) AS avg_completion_rate,
       min(s.session_start) AS first_viewing_date, max(s.session_start) AS last_viewing_date
FROM viewing_sessions s JOIN content c ON c.id = s.content_id
WHERE s.session_start >= TIMESTAMP '2024-01-06 00:00:00' AND s.duration_seconds > 0
GROUP BY c.id, c.title, c.content_type, c.genre
