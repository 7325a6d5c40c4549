-- Headline figures; each is 0 on empty input.
SELECT CAST(CAST(sign(secs) * ((2 * abs(secs * 100) + 3600) // 7200) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) AS total_hours_watched,
       avg_rating, avg_completion
FROM (SELECT coalesce((SELECT sum(duration_seconds) FROM viewing_sessions), 0) AS secs,
             CAST(coalesce((SELECT avg(rating) FROM ratings), 0) AS DOUBLE) AS avg_rating,
             CAST(coalesce((SELECT avg(completion_rate) FROM viewing_sessions), 0) AS DOUBLE) AS avg_completion)
