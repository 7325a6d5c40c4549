-- Active accounts that logged in during the 30 days before 2024-07-01.
WITH u AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                 first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                 age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST,
                 created_at NULLS LAST, last_login NULLS LAST, is_active NULLS LAST,
                 payment_method NULLS LAST, device_preference NULLS LAST) AS rn
    FROM users)
SELECT id AS user_id, username, subscription_plan, last_login FROM u
WHERE rn = 1 AND is_active AND last_login >= TIMESTAMP '2024-06-01 00:00:00'
