-- Every subscription event with its user's count of events of that type.
SELECT user_id, event_type, event_date, previous_plan, new_plan,
       CAST(count(*) OVER (PARTITION BY user_id, event_type) AS BIGINT) AS event_count,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM subscription_events
ORDER BY event_date DESC NULLS FIRST, user_id ASC
