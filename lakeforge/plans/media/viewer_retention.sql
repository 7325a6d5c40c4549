-- Viewers by month of their first session, and how many of them watch in each later month.
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('month', session_start)::DATE AS month
    FROM viewing_sessions WHERE duration_seconds > 0),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM visits GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM visits),
active AS (SELECT cohort_month, month, count(*) AS viewers FROM visits JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       coalesce(viewers, 0) AS active_viewers,
       (((coalesce(viewers, 0) * 2000 + cohort_size) // (2 * cohort_size)) / 10)::DECIMAL(5,1) AS retention_pct
FROM sizes JOIN months ON month >= cohort_month LEFT JOIN active USING (cohort_month, month)
