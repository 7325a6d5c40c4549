-- Rows before and after removing inactive accounts and, level by level, their rows.
WITH u AS (SELECT id, is_active FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users) WHERE rn = 1 AND is_active = FALSE),
kept_sessions AS (SELECT * FROM viewing_sessions WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM u)),
gone_sessions AS (SELECT DISTINCT id FROM viewing_sessions WHERE user_id IN (SELECT id FROM u)
                  EXCEPT SELECT id FROM kept_sessions)
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before,
       (SELECT count(*) FROM users WHERE id IS NULL OR id NOT IN (SELECT id FROM u)) AS rows_after
UNION ALL SELECT 'viewing_sessions', (SELECT count(*) FROM viewing_sessions), (SELECT count(*) FROM kept_sessions)
UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings),
       (SELECT count(*) FROM ratings WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM u))
UNION ALL SELECT 'subscription_events', (SELECT count(*) FROM subscription_events),
       (SELECT count(*) FROM subscription_events WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM u))
UNION ALL SELECT 'episode_viewing', (SELECT count(*) FROM episode_viewing),
       (SELECT count(*) FROM episode_viewing WHERE (user_id IS NULL OR user_id NOT IN (SELECT id FROM u))
           AND (viewing_session_id IS NULL OR viewing_session_id NOT IN (SELECT id FROM gone_sessions)))
