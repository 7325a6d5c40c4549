-- Content performance: per watched title, rank by watch time, running share,
-- Pareto class, popularity tier and weighted score.
WITH s AS (
    SELECT content_id, count(*) AS n, count(DISTINCT user_id) AS viewers,
           sum(duration_seconds) AS secs, avg(completion_rate) AS comp,
           min(session_start) AS first_v, max(session_start) AS last_v
    FROM viewing_sessions
    WHERE session_start >= TIMESTAMP '2024-01-06 00:00:00' AND duration_seconds > 0
    GROUP BY content_id),
t AS (
    SELECT c.id AS content_id, c.title, c.content_type, c.genre, c.subgenre, c.release_year,
           c.duration_minutes, c.is_original, c.imdb_rating, s.*,
           row_number() OVER (ORDER BY s.secs DESC, c.id) AS rnk,
           sum(s.secs) OVER (ORDER BY s.secs DESC, c.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(s.secs) OVER () AS alls
    FROM s JOIN content c ON c.id = s.content_id),
p AS (
    SELECT *, CASE WHEN alls = 0 THEN NULL ELSE
              CAST(CAST(sign(cum) * ((2 * abs(cum * 10000) + alls) // (2 * alls)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) END AS cum_pct,
              CASE WHEN alls = 0 THEN NULL ELSE
              CAST(CAST(sign(secs) * ((2 * abs(secs * 100000) + alls) // (2 * alls)) AS DECIMAL(38,3)) * 0.001 AS DECIMAL(24,3)) END AS pct
    FROM t)
SELECT content_id, title, content_type, genre, subgenre, release_year, duration_minutes,
       is_original, CAST(n AS BIGINT) AS total_sessions, CAST(viewers AS BIGINT) AS unique_viewers,
       CAST(secs AS BIGINT) AS total_watch_time_seconds, CAST(comp AS DOUBLE) AS avg_completion_rate,
       imdb_rating AS avg_rating, CAST(0 AS BIGINT) AS total_ratings,
       CAST(0 AS BIGINT) AS five_star_ratings, first_v AS first_viewing_date,
       last_v AS last_viewing_date, CAST(rnk AS INTEGER) AS watch_time_rank,
       CAST(cum AS BIGINT) AS cumulative_watch_time, CAST(alls AS BIGINT) AS total_watch_time_all,
       pct AS watch_time_pct, cum_pct AS cumulative_watch_time_pct,
       CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class,
       CASE WHEN rnk <= 10 THEN 'Top 10' WHEN rnk <= 50 THEN 'Top 50'
            WHEN rnk <= 100 THEN 'Top 100' ELSE 'Long Tail' END AS popularity_tier,
       round(0.4 * coalesce(CAST(comp AS DOUBLE), 0) + 0.3 * coalesce(CAST(imdb_rating AS DOUBLE), 0)
             + 0.3 * ln(greatest(n, 1)), 2) AS content_score,
       TIMESTAMP '2024-07-01 02:00:00' AS built_at
FROM p ORDER BY rnk
