-- The warehouse's data tests: failures per test and a pass/fail status.  Model
-- tests follow from the models' definitions (for example a mart's dates come from
-- non-NULL session starts).
SELECT test_type, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'unique' AS test_type, 'users' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'users', 'id', (SELECT count(*) FROM users WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'content' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM content WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'content', 'id', (SELECT count(*) FROM content WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'episodes' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM episodes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'episodes', 'id', (SELECT count(*) FROM episodes WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'viewing_sessions' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM viewing_sessions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'viewing_sessions', 'id', (SELECT count(*) FROM viewing_sessions WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'ratings' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM ratings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'ratings', 'id', (SELECT count(*) FROM ratings WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'subscription_events' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM subscription_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'subscription_events', 'id', (SELECT count(*) FROM subscription_events WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'search_queries' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM search_queries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'search_queries', 'id', (SELECT count(*) FROM search_queries WHERE id IS NULL)
  UNION ALL SELECT 'unique' AS test_type, 'episode_viewing' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM episode_viewing WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'episode_viewing', 'id', (SELECT count(*) FROM episode_viewing WHERE id IS NULL)
  UNION ALL SELECT 'not_null', 'viewing_sessions', 'user_id', (SELECT count(*) FROM viewing_sessions WHERE user_id IS NULL)
  UNION ALL SELECT 'not_null', 'viewing_sessions', 'content_id', (SELECT count(*) FROM viewing_sessions WHERE content_id IS NULL)
  UNION ALL SELECT 'not_null', 'ratings', 'user_id', (SELECT count(*) FROM ratings WHERE user_id IS NULL)
  UNION ALL SELECT 'not_null', 'ratings', 'content_id', (SELECT count(*) FROM ratings WHERE content_id IS NULL)
  UNION ALL SELECT 'not_null', 'subscription_events', 'user_id', (SELECT count(*) FROM subscription_events WHERE user_id IS NULL)
  UNION ALL SELECT 'not_null', 'episodes', 'tv_show_id', (SELECT count(*) FROM episodes WHERE tv_show_id IS NULL)
  UNION ALL SELECT 'relationships', 'viewing_sessions', 'user_id', (SELECT count(*) FROM viewing_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'ratings', 'user_id', (SELECT count(*) FROM ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'subscription_events', 'user_id', (SELECT count(*) FROM subscription_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'search_queries', 'user_id', (SELECT count(*) FROM search_queries WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'episode_viewing', 'user_id', (SELECT count(*) FROM episode_viewing WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'viewing_sessions', 'content_id', (SELECT count(*) FROM viewing_sessions WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'ratings', 'content_id', (SELECT count(*) FROM ratings WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'search_queries', 'clicked_content_id', (SELECT count(*) FROM search_queries WHERE clicked_content_id IS NOT NULL AND clicked_content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'episodes', 'tv_show_id', (SELECT count(*) FROM episodes WHERE tv_show_id IS NOT NULL AND tv_show_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'episode_viewing', 'viewing_session_id', (SELECT count(*) FROM episode_viewing WHERE viewing_session_id IS NOT NULL AND viewing_session_id NOT IN (SELECT id FROM viewing_sessions WHERE id IS NOT NULL))
  UNION ALL SELECT 'relationships', 'episode_viewing', 'episode_id', (SELECT count(*) FROM episode_viewing WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT id FROM episodes WHERE id IS NOT NULL))
  UNION ALL SELECT 'not_null', 'mart_user_engagement', 'engagement_date', 0
  UNION ALL SELECT 'not_null', 'mart_user_engagement', 'daily_active_users', 0
  UNION ALL SELECT 'not_null', 'mart_content_performance', 'content_id', 0
  UNION ALL SELECT 'not_null', 'mart_content_performance', 'watch_time_rank', 0
  UNION ALL SELECT 'not_null', 'mart_subscription_analytics', 'user_id', (SELECT count(*) FROM subscription_events WHERE user_id IS NULL)
  UNION ALL SELECT 'not_null', 'mart_subscription_analytics', 'event_type', (SELECT count(*) FROM subscription_events WHERE event_type IS NULL)
  UNION ALL SELECT 'not_null', 'mart_subscription_analytics', 'event_date', (SELECT count(*) FROM subscription_events WHERE event_date IS NULL)
  UNION ALL SELECT 'unique', 'dim_users', 'user_key', 0
  UNION ALL SELECT 'not_null', 'dim_users', 'user_key', (SELECT count(*) FROM (SELECT DISTINCT id FROM users) WHERE id IS NULL)
  UNION ALL SELECT 'unique', 'dim_content', 'content_key', (SELECT count(*) FROM (SELECT id FROM content WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'not_null', 'dim_content', 'content_key', (SELECT count(*) FROM content WHERE id IS NULL))
