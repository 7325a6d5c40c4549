-- NULL rows per required column of the media source.
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT 'users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM users
  UNION ALL SELECT 'users', 'email', count(*) FILTER (WHERE email IS NULL) FROM users
  UNION ALL SELECT 'users', 'username', count(*) FILTER (WHERE username IS NULL) FROM users
  UNION ALL SELECT 'users', 'country', count(*) FILTER (WHERE country IS NULL) FROM users
  UNION ALL SELECT 'users', 'subscription_plan', count(*) FILTER (WHERE subscription_plan IS NULL) FROM users
  UNION ALL SELECT 'users', 'subscription_start', count(*) FILTER (WHERE subscription_start IS NULL) FROM users
  UNION ALL SELECT 'content', 'id', count(*) FILTER (WHERE id IS NULL) FROM content
  UNION ALL SELECT 'content', 'title', count(*) FILTER (WHERE title IS NULL) FROM content
  UNION ALL SELECT 'content', 'content_type', count(*) FILTER (WHERE content_type IS NULL) FROM content
  UNION ALL SELECT 'content', 'genre', count(*) FILTER (WHERE genre IS NULL) FROM content
  UNION ALL SELECT 'content', 'duration_minutes', count(*) FILTER (WHERE duration_minutes IS NULL) FROM content
  UNION ALL SELECT 'viewing_sessions', 'id', count(*) FILTER (WHERE id IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'session_start', count(*) FILTER (WHERE session_start IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'duration_seconds', count(*) FILTER (WHERE duration_seconds IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'platform', count(*) FILTER (WHERE platform IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'viewing_sessions', 'device_type', count(*) FILTER (WHERE device_type IS NULL) FROM viewing_sessions
  UNION ALL SELECT 'ratings', 'id', count(*) FILTER (WHERE id IS NULL) FROM ratings
  UNION ALL SELECT 'ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM ratings
  UNION ALL SELECT 'ratings', 'content_id', count(*) FILTER (WHERE content_id IS NULL) FROM ratings
  UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
  UNION ALL SELECT 'subscription_events', 'id', count(*) FILTER (WHERE id IS NULL) FROM subscription_events
  UNION ALL SELECT 'subscription_events', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM subscription_events
  UNION ALL SELECT 'subscription_events', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM subscription_events
  UNION ALL SELECT 'search_queries', 'id', count(*) FILTER (WHERE id IS NULL) FROM search_queries
  UNION ALL SELECT 'search_queries', 'query_text', count(*) FILTER (WHERE query_text IS NULL) FROM search_queries
  UNION ALL SELECT 'episodes', 'id', count(*) FILTER (WHERE id IS NULL) FROM episodes
  UNION ALL SELECT 'episodes', 'tv_show_id', count(*) FILTER (WHERE tv_show_id IS NULL) FROM episodes
  UNION ALL SELECT 'episodes', 'season_number', count(*) FILTER (WHERE season_number IS NULL) FROM episodes
  UNION ALL SELECT 'episodes', 'episode_number', count(*) FILTER (WHERE episode_number IS NULL) FROM episodes
  UNION ALL SELECT 'episodes', 'title', count(*) FILTER (WHERE title IS NULL) FROM episodes
  UNION ALL SELECT 'episodes', 'duration_minutes', count(*) FILTER (WHERE duration_minutes IS NULL) FROM episodes
  UNION ALL SELECT 'episode_viewing', 'id', count(*) FILTER (WHERE id IS NULL) FROM episode_viewing
  UNION ALL SELECT 'episode_viewing', 'episode_id', count(*) FILTER (WHERE episode_id IS NULL) FROM episode_viewing
  UNION ALL SELECT 'episode_viewing', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM episode_viewing
  UNION ALL SELECT 'episode_viewing', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM episode_viewing
  UNION ALL SELECT 'episode_viewing', 'duration_watched', count(*) FILTER (WHERE duration_watched IS NULL) FROM episode_viewing)
