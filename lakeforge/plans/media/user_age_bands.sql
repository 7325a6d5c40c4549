-- Age band of each account on 2024-07-01 by its latest possible birth date.
WITH born AS (
    SELECT user_id, birth_date FROM birth_dates
    WHERE birth_date > DATE '1900-01-01' AND birth_date <= CAST(declared_at AS DATE)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY declared_at DESC, birth_date DESC) = 1),
u AS (
    SELECT id, age_group FROM users QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST, first_name NULLS LAST,
                 last_name NULLS LAST, country NULLS LAST, age_group NULLS LAST, subscription_plan NULLS LAST,
                 subscription_start NULLS LAST, subscription_end NULLS LAST, created_at NULLS LAST,
                 last_login NULLS LAST, is_active NULLS LAST, payment_method NULLS LAST,
                 device_preference NULLS LAST) = 1),
aged AS (SELECT u.id AS user_id, age_group, CAST(year(birth_date) AS INTEGER) AS birth_year, 2024 - year(birth_date) AS age
         FROM u LEFT JOIN born ON born.user_id = u.id)
SELECT user_id, age_group, birth_year,
       CASE WHEN age <= 17 THEN '13-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age > 54 THEN '55+' END AS age_band
FROM aged
