-- Daily engagement per country, age group and plan; ratios rounded half up exactly.
WITH u AS (
    SELECT id, country, age_group, subscription_plan, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users),
g AS (
    SELECT date_trunc('day', s.session_start) AS engagement_date, u.country AS country_code,
           u.age_group AS customer_tier, u.subscription_plan,
           count(DISTINCT s.user_id) AS dau, count(DISTINCT s.content_id) AS ucv,
           count(*) AS n, sum(s.duration_seconds) AS secs,
           avg(s.completion_rate) AS comp, avg(s.buffering_count) AS buf,
           count(*) FILTER (WHERE platform = 'web') AS web,
           count(*) FILTER (WHERE platform LIKE 'mobile%') AS mobile,
           count(*) FILTER (WHERE platform = 'smart_tv') AS tv,
           count(*) FILTER (WHERE quality IN ('4K', 'HDR')) AS hq,
           count(*) FILTER (WHERE quality = 'Full HD') AS fhd,
           count(*) FILTER (WHERE quality = 'HD') AS hd,
           count(*) FILTER (WHERE quality = 'SD') AS sd
    FROM viewing_sessions s JOIN u ON u.id = s.user_id AND u.rn = 1
    WHERE s.session_start >= TIMESTAMP '2024-01-06 00:00:00' AND s.duration_seconds > 0
    GROUP BY 1, 2, 3, 4)
SELECT engagement_date, country_code, customer_tier, subscription_plan,
       CAST(dau AS BIGINT) AS daily_active_users, CAST(ucv AS BIGINT) AS unique_content_viewed,
       CAST(n AS BIGINT) AS total_sessions, CAST(secs AS BIGINT) AS total_watch_time_seconds,
       CAST(comp AS DOUBLE) AS avg_completion_rate, CAST(buf AS DOUBLE) AS avg_buffering_count,
       CAST(web AS BIGINT) AS web_sessions, CAST(mobile AS BIGINT) AS mobile_sessions,
       CAST(tv AS BIGINT) AS tv_sessions, CAST(hq AS BIGINT) AS high_quality_sessions,
       CAST(fhd AS BIGINT) AS full_hd_sessions, CAST(hd AS BIGINT) AS hd_sessions,
       CAST(sd AS BIGINT) AS sd_sessions,
       CAST(CAST(sign(secs) * ((2 * abs(secs * 100) + 3600) // 7200) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) AS total_watch_time_hours,
       CAST(CAST((2 * n * 100 + dau) // (2 * dau) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) AS sessions_per_user,
       CAST(CAST(sign(secs) * ((2 * abs(secs * 100) + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) AS avg_session_duration_seconds,
       CAST(CAST((2 * web * 1000 + n) // (2 * n) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(24,1)) AS web_sessions_pct,
       CAST(CAST((2 * mobile * 1000 + n) // (2 * n) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(24,1)) AS mobile_sessions_pct,
       CAST(CAST((2 * tv * 1000 + n) // (2 * n) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(24,1)) AS tv_sessions_pct,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM g
ORDER BY engagement_date DESC, total_watch_time_seconds DESC
