-- Latest loaded row per account; a NULL load time counts as now and wins.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users)
SELECT id AS user_id, email, username, first_name, last_name, country, age_group,
       subscription_plan, subscription_start, subscription_end, created_at, last_login,
       is_active, payment_method, device_preference, _loaded_at
FROM ranked WHERE rn = 1
