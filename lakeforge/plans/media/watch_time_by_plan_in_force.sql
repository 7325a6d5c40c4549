-- Watch time per month and plan; the plan is that of the viewer's latest event at the session's start.
WITH sessions AS (
    SELECT user_id, session_start, duration_seconds FROM viewing_sessions
    WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0),
events AS (
    SELECT user_id, event_date, first(new_plan ORDER BY id DESC) AS new_plan
    FROM subscription_events
    WHERE event_type IS DISTINCT FROM 'payment_failed' AND event_date IS NOT NULL GROUP BY user_id, event_date)
SELECT date_trunc('month', session_start)::DATE AS watch_month, new_plan AS plan, count(*) AS sessions,
       count(DISTINCT s.user_id) AS viewers, sum(duration_seconds)::BIGINT AS watch_time_seconds
FROM sessions s ASOF LEFT JOIN events e ON s.user_id = e.user_id AND s.session_start >= e.event_date
GROUP BY ALL
