-- Sessions with the 2024-03-15 load day cleaned: non-positive durations dropped,
-- identical rows kept once; other days and undated rows unchanged.
SELECT DISTINCT * FROM viewing_sessions
WHERE CAST(_loaded_at AS DATE) = DATE '2024-03-15' AND (duration_seconds IS NULL OR duration_seconds > 0)
UNION ALL
SELECT * FROM viewing_sessions
WHERE _loaded_at IS NULL OR CAST(_loaded_at AS DATE) <> DATE '2024-03-15'
