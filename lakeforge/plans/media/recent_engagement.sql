-- The seven latest days with sessions.
SELECT CAST(session_start AS DATE) AS viewing_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(CAST(sign(sum(duration_seconds)) * ((2 * abs(sum(duration_seconds) * 10) + 3600) // 7200) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(24,1)) AS total_hours_watched
FROM viewing_sessions WHERE session_start IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 7
