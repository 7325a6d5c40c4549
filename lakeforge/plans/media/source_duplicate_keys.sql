-- Declared-unique key values held by several rows.
SELECT table_name, key_columns, key_value, CAST(n AS BIGINT) AS occurrences FROM (
  SELECT 'users' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'content', 'id', CAST(id AS VARCHAR), count(*) FROM content WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'episodes', 'id', CAST(id AS VARCHAR), count(*) FROM episodes WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'viewing_sessions', 'id', CAST(id AS VARCHAR), count(*) FROM viewing_sessions WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'ratings', 'id', CAST(id AS VARCHAR), count(*) FROM ratings WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'subscription_events', 'id', CAST(id AS VARCHAR), count(*) FROM subscription_events WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'search_queries', 'id', CAST(id AS VARCHAR), count(*) FROM search_queries WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'episode_viewing', 'id', CAST(id AS VARCHAR), count(*) FROM episode_viewing WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT 'users', 'email', email, count(*) FROM users WHERE email IS NOT NULL GROUP BY email
  UNION ALL SELECT 'users', 'username', username, count(*) FROM users WHERE username IS NOT NULL GROUP BY username
  UNION ALL SELECT 'ratings', 'user_id,content_id', CAST(user_id AS VARCHAR) || '|' || CAST(content_id AS VARCHAR), count(*) FROM ratings WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY user_id, content_id
  UNION ALL SELECT 'episodes', 'tv_show_id,season_number,episode_number', CAST(tv_show_id AS VARCHAR) || '|' || CAST(season_number AS VARCHAR) || '|' || CAST(episode_number AS VARCHAR), count(*) FROM episodes WHERE tv_show_id IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL GROUP BY tv_show_id, season_number, episode_number)
WHERE n > 1
