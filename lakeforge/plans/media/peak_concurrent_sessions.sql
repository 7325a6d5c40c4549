-- For each day the largest number of sessions running at once, counted at every start, end and midnight.
WITH kept AS (
    SELECT session_start AS since, session_start + to_seconds(duration_seconds) AS until
    FROM viewing_sessions WHERE duration_seconds > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, session_start, duration_seconds) = 1),
changes AS (
    SELECT since AS moment, 1 AS change FROM kept
    UNION ALL SELECT until, -1 FROM kept
    UNION ALL SELECT unnest(generate_series(date_trunc('day', since), until, INTERVAL 1 DAY)), 0 FROM kept),
running AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS sessions FROM changes GROUP BY moment)
SELECT moment::DATE AS day, sessions::BIGINT AS peak_sessions, moment AS peak_at FROM running WHERE sessions > 0
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY sessions DESC, moment) = 1
