-- Distinct users with a session.
SELECT DISTINCT user_id FROM viewing_sessions WHERE user_id IS NOT NULL
