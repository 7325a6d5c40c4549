-- Foreign keys pointing to no parent row.
WITH rel(child, parent, v) AS (
  SELECT 'viewing_sessions.user_id', 'users.id', user_id FROM viewing_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings.user_id', 'users.id', user_id FROM ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'subscription_events.user_id', 'users.id', user_id FROM subscription_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'search_queries.user_id', 'users.id', user_id FROM search_queries WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'episode_viewing.user_id', 'users.id', user_id FROM episode_viewing WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'viewing_sessions.content_id', 'content.id', content_id FROM viewing_sessions WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings.content_id', 'content.id', content_id FROM ratings WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL)
  UNION ALL SELECT 'search_queries.clicked_content_id', 'content.id', clicked_content_id FROM search_queries WHERE clicked_content_id IS NOT NULL AND clicked_content_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL)
  UNION ALL SELECT 'episodes.tv_show_id', 'content.id', tv_show_id FROM episodes WHERE tv_show_id IS NOT NULL AND tv_show_id NOT IN (SELECT id FROM content WHERE id IS NOT NULL)
  UNION ALL SELECT 'episode_viewing.viewing_session_id', 'viewing_sessions.id', viewing_session_id FROM episode_viewing WHERE viewing_session_id IS NOT NULL AND viewing_session_id NOT IN (SELECT id FROM viewing_sessions WHERE id IS NOT NULL)
  UNION ALL SELECT 'episode_viewing.episode_id', 'episodes.id', episode_id FROM episode_viewing WHERE episode_id IS NOT NULL AND episode_id NOT IN (SELECT id FROM episodes WHERE id IS NOT NULL)),
names(child, parent) AS (VALUES
  ('viewing_sessions.user_id', 'users.id'), ('ratings.user_id', 'users.id'),
  ('subscription_events.user_id', 'users.id'), ('search_queries.user_id', 'users.id'),
  ('episode_viewing.user_id', 'users.id'), ('viewing_sessions.content_id', 'content.id'),
  ('ratings.content_id', 'content.id'), ('search_queries.clicked_content_id', 'content.id'),
  ('episodes.tv_show_id', 'content.id'), ('episode_viewing.viewing_session_id', 'viewing_sessions.id'),
  ('episode_viewing.episode_id', 'episodes.id'))
SELECT n.child, n.parent, CAST(count(r.v) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT r.v) AS BIGINT) AS orphan_values
FROM names n LEFT JOIN rel r ON r.child = n.child
GROUP BY n.child, n.parent
