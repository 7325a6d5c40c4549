-- Sessions with every load day cleaned; undated rows unchanged.
SELECT DISTINCT * FROM viewing_sessions
WHERE _loaded_at IS NOT NULL AND (duration_seconds IS NULL OR duration_seconds > 0)
UNION ALL
SELECT * FROM viewing_sessions WHERE _loaded_at IS NULL
