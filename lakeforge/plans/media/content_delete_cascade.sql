-- Rows before and after deleting titles that no country offers, and the clicks cleared.
WITH gone AS (SELECT id FROM content WHERE available_countries IS NULL OR len(available_countries) = 0),
kept_sessions AS (SELECT * FROM viewing_sessions WHERE content_id IS NULL OR content_id NOT IN (SELECT id FROM gone)),
gone_sessions AS (SELECT id FROM viewing_sessions WHERE content_id IN (SELECT id FROM gone)
                  EXCEPT SELECT id FROM kept_sessions),
gone_episodes AS (SELECT id FROM episodes WHERE tv_show_id IN (SELECT id FROM gone))
SELECT 'content' AS table_name, (SELECT count(*) FROM content) AS rows_before,
       (SELECT count(*) FROM content WHERE id NOT IN (SELECT id FROM gone)) AS rows_after, 0 AS cleared_references
UNION ALL SELECT 'viewing_sessions', (SELECT count(*) FROM viewing_sessions), (SELECT count(*) FROM kept_sessions), 0
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
       (SELECT count(*) FROM ratings WHERE content_id IS NULL OR content_id NOT IN (SELECT id FROM gone)), 0
UNION ALL SELECT 'episodes', (SELECT count(*) FROM episodes),
       (SELECT count(*) FROM episodes WHERE tv_show_id IS NULL OR tv_show_id NOT IN (SELECT id FROM gone)), 0
UNION ALL SELECT 'episode_viewing', (SELECT count(*) FROM episode_viewing),
       (SELECT count(*) FROM episode_viewing
        WHERE (episode_id IS NULL OR episode_id NOT IN (SELECT id FROM gone_episodes))
          AND (viewing_session_id IS NULL OR viewing_session_id NOT IN (SELECT id FROM gone_sessions))), 0
UNION ALL SELECT 'search_queries', (SELECT count(*) FROM search_queries), (SELECT count(*) FROM search_queries),
       (SELECT count(*) FROM search_queries WHERE clicked_content_id IN (SELECT id FROM gone))
