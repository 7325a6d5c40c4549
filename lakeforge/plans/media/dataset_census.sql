-- Row counts, four subsets, and the two totals.
WITH m(metric, count) AS (
  SELECT 'users', count(*) FROM users
  UNION ALL SELECT 'active_users', count(*) FILTER (WHERE is_active) FROM users
  UNION ALL SELECT 'content', count(*) FROM content
  UNION ALL SELECT 'movies', count(*) FILTER (WHERE content_type = 'movie') FROM content
  UNION ALL SELECT 'tv_shows', count(*) FILTER (WHERE content_type = 'tv_show') FROM content
  UNION ALL SELECT 'documentaries', count(*) FILTER (WHERE content_type = 'documentary') FROM content
  UNION ALL SELECT 'viewing_sessions', count(*) FROM viewing_sessions
  UNION ALL SELECT 'ratings', count(*) FROM ratings
  UNION ALL SELECT 'subscription_events', count(*) FROM subscription_events
  UNION ALL SELECT 'search_queries', count(*) FROM search_queries
  UNION ALL SELECT 'episodes', count(*) FROM episodes
  UNION ALL SELECT 'episode_viewing', count(*) FROM episode_viewing)
SELECT metric, CAST(count AS BIGINT) AS count FROM m
UNION ALL SELECT 'total', CAST(sum(count) AS BIGINT) FROM m
UNION ALL SELECT 'total_tables_only', CAST(sum(count) FILTER (WHERE metric NOT IN ('active_users', 'movies', 'tv_shows', 'documentaries')) AS BIGINT) FROM m
