-- Distinct platforms of the cleaned sessions.
SELECT DISTINCT platform AS platform_id, platform AS platform_name FROM viewing_sessions
WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0
