-- Recomputed end time and completion of each session of a known title.
SELECT s.id, s.content_id,
       s.session_start + to_seconds(s.duration_seconds) AS computed_end,
       CASE WHEN c.duration_minutes IS NULL OR c.duration_minutes = 0 THEN NULL
            WHEN s.duration_seconds >= c.duration_minutes * 60 THEN CAST(100 AS DECIMAL(24,2))
            ELSE CAST(CAST(sign(s.duration_seconds) * ((2 * abs(CAST(s.duration_seconds AS BIGINT) * 10000)
                      + abs(c.duration_minutes * 60)) // (2 * abs(c.duration_minutes * 60)))
                      * sign(c.duration_minutes) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) END AS computed_completion,
       s.completion_rate
FROM viewing_sessions s JOIN content c ON c.id = s.content_id
