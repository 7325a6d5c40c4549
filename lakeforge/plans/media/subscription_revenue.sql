-- Revenue per month and currency; copies of an event count once.
SELECT date_trunc('month', event_date)::DATE AS event_month, upper(trim(currency)) AS currency,
       count(*) AS payments, count(DISTINCT user_id) AS paying_users, sum(amount)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT ON (id) * FROM subscription_events)
WHERE amount IS NOT NULL AND event_type IS DISTINCT FROM 'payment_failed'
GROUP BY ALL
