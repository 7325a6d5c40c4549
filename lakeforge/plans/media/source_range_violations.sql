-- Rows breaking each range, positivity or length rule; NULL passes.
SELECT 'release_year' AS rule_name, 'content' AS table_name, 'release_year' AS column_name, CAST(count(*) FILTER (WHERE release_year NOT BETWEEN 1900 AND 2024) AS BIGINT) AS violations FROM content
UNION ALL SELECT 'content_duration', 'content', 'duration_minutes', CAST(count(*) FILTER (WHERE duration_minutes <= 0) AS BIGINT) FROM content
UNION ALL SELECT 'session_duration', 'viewing_sessions', 'duration_seconds', CAST(count(*) FILTER (WHERE duration_seconds <= 0) AS BIGINT) FROM viewing_sessions
UNION ALL SELECT 'content_score', 'content', 'imdb_rating', CAST(count(*) FILTER (WHERE imdb_rating NOT BETWEEN 0 AND 10) AS BIGINT) FROM content
UNION ALL SELECT 'episode_score', 'episodes', 'imdb_rating', CAST(count(*) FILTER (WHERE imdb_rating NOT BETWEEN 0 AND 10) AS BIGINT) FROM episodes
UNION ALL SELECT 'session_completion', 'viewing_sessions', 'completion_rate', CAST(count(*) FILTER (WHERE completion_rate NOT BETWEEN 0 AND 100) AS BIGINT) FROM viewing_sessions
UNION ALL SELECT 'episode_completion', 'episode_viewing', 'completion_rate', CAST(count(*) FILTER (WHERE completion_rate NOT BETWEEN 0 AND 100) AS BIGINT) FROM episode_viewing
UNION ALL SELECT 'rating_value', 'ratings', 'rating', CAST(count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS BIGINT) FROM ratings
UNION ALL SELECT 'country_length', 'users', 'country', CAST(count(*) FILTER (WHERE length(country) > 3) AS BIGINT) FROM users
