-- Sessions from 2024-01-06 on with a positive duration.
SELECT id AS viewing_session_id, user_id, content_id, session_start, session_end,
       duration_seconds, completion_rate, buffering_count, avg_bitrate, platform,
       device_type, quality, city, ip_address, _loaded_at
FROM viewing_sessions
WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0
