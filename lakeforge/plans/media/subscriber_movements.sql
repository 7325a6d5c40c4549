-- Each user's state at the start and end of each month, looked up anew for every month.
WITH e AS (
    SELECT user_id, event_date, event_type <> 'cancellation' AS subscribed FROM subscription_events
    WHERE event_date IS NOT NULL AND event_type <> 'payment_failed'
    QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY id DESC) = 1),
m AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(event_date)), date_trunc('month', max(event_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
s AS (
    SELECT month, user_id,
           coalesce(last(subscribed ORDER BY event_date) FILTER (event_date < month), false) AS o,
           coalesce(last(subscribed ORDER BY event_date) FILTER (event_date < month + INTERVAL 1 MONTH), false) AS c,
           coalesce(bool_or(subscribed) FILTER (event_date < month), false) AS earlier
    FROM m, e GROUP BY ALL)
SELECT month, count_if(o) AS opening, count_if(c AND NOT earlier) AS new_subscribers,
       count_if(c AND NOT o AND earlier) AS returning_subscribers, count_if(o AND NOT c) AS lost_subscribers,
       count_if(c) AS closing,
       CASE WHEN count_if(o) > 0 THEN CAST((count_if(o AND NOT c) * 2000 + count_if(o)) // (2 * count_if(o)) AS DECIMAL(12, 1)) / 10
       END AS churn_pct
FROM s GROUP BY month
