-- Recomputed end time and completion of each episode viewing of a known episode.
SELECT v.id, v.episode_id, v.start_time + to_seconds(v.duration_watched) AS computed_end,
       CASE WHEN e.duration_minutes IS NULL OR e.duration_minutes = 0 THEN NULL
            WHEN v.duration_watched >= e.duration_minutes * 60 THEN CAST(100 AS DECIMAL(24,2))
            ELSE CAST(CAST(sign(v.duration_watched) * ((2 * abs(CAST(v.duration_watched AS BIGINT) * 10000)
                      + abs(e.duration_minutes * 60)) // (2 * abs(e.duration_minutes * 60)))
                      * sign(e.duration_minutes) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(24,2)) END AS computed_completion,
       v.completion_rate
FROM episode_viewing v JOIN episodes e ON e.id = v.episode_id
