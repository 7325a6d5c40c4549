-- User dimension over raw sessions and events, as of 2024-07-01.
WITH u AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users),
v AS (
    SELECT user_id, count(*) AS n, sum(duration_seconds) AS secs,
           avg(completion_rate) AS comp, min(session_start) AS first_v,
           max(session_start) AS last_v
    FROM viewing_sessions GROUP BY user_id),
e AS (
    SELECT user_id, min(event_date) AS first_e, max(event_date) AS last_e,
           count(*) FILTER (WHERE event_type = 'subscription_start') AS starts,
           count(*) FILTER (WHERE event_type = 'cancellation') AS cancels
    FROM subscription_events GROUP BY user_id)
SELECT u.id AS user_key, email, username, first_name, last_name,
       first_name || ' ' || last_name AS full_name, upper(country) AS country_code,
       age_group, subscription_plan, subscription_start, subscription_end, payment_method,
       CASE WHEN subscription_plan IN ('premium', 'family', 'ultimate') THEN 'Premium'
            WHEN subscription_plan = 'free_trial' THEN 'Free Trial' ELSE 'Basic' END AS customer_tier,
       is_active, last_login, created_at AS registration_date, device_preference,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_viewing_sessions,
       CAST(coalesce(v.secs, 0) AS BIGINT) AS total_watch_time_seconds,
       CAST(coalesce(v.comp, 0) AS DOUBLE) AS avg_completion_rate,
       v.first_v AS first_viewing_date, v.last_v AS last_viewing_date,
       e.first_e AS first_subscription_date, e.last_e AS last_subscription_event_date,
       CAST(coalesce(e.starts, 0) AS BIGINT) AS subscription_starts,
       CAST(coalesce(e.cancels, 0) AS BIGINT) AS cancellations,
       CASE WHEN v.n IS NULL THEN 'Never Watched'
            WHEN DATE '2024-07-01' - CAST(v.last_v AS DATE) <= 30 THEN 'Active'
            ELSE 'Inactive' END AS engagement_status,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM u LEFT JOIN v ON v.user_id = u.id LEFT JOIN e ON e.user_id = u.id
WHERE u.rn = 1
