-- Search queries with the user cleared where the account's latest row is inactive.
WITH u AS (SELECT id, is_active FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users) WHERE rn = 1 AND is_active = FALSE)
SELECT q.id, CASE WHEN u.id IS NOT NULL THEN NULL ELSE q.user_id END AS user_id, q.query_text,
       q.search_date, q.results_count, q.clicked_content_id, q.search_filters, q.session_id,
       q._loaded_at
FROM search_queries q LEFT JOIN u ON u.id = q.user_id
