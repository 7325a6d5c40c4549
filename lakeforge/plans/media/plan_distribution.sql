-- Accounts and share per plan over the latest row of each account.
WITH u AS (SELECT DISTINCT ON (id) id, subscription_plan FROM users
           ORDER BY id, _loaded_at DESC NULLS FIRST, email NULLS LAST, username NULLS LAST,
                    first_name NULLS LAST, last_name NULLS LAST, country NULLS LAST,
                    age_group NULLS LAST, subscription_plan NULLS LAST),
g AS (SELECT subscription_plan, count(*) AS n FROM u GROUP BY 1)
SELECT subscription_plan, CAST(n AS BIGINT) AS count,
       CAST(CAST((2 * n * 1000 + (SELECT sum(n) FROM g)) // (2 * (SELECT sum(n) FROM g)) AS DECIMAL(38,1)) * 0.1 AS DECIMAL(24,1)) AS percentage
FROM g ORDER BY count DESC, subscription_plan ASC NULLS LAST
