-- Session fact over cleaned sessions.
SELECT id AS viewing_session_key, user_id AS user_key, content_id AS content_key,
       CAST(session_start AS DATE) AS date_key, platform, device_type, quality, city,
       session_start, session_end, duration_seconds, completion_rate, buffering_count,
       avg_bitrate,
       CASE WHEN completion_rate >= 90 THEN 'Complete' WHEN completion_rate >= 50 THEN 'Partial'
            ELSE 'Abandoned' END AS completion_status,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM viewing_sessions
WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0
