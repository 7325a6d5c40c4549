-- The first five sessions in key order.
SELECT id, user_id, content_id, session_start FROM viewing_sessions
ORDER BY id, _loaded_at NULLS LAST, user_id NULLS LAST, content_id NULLS LAST,
         session_start NULLS LAST, session_end NULLS LAST, duration_seconds NULLS LAST,
         platform NULLS LAST, device_type NULLS LAST, quality NULLS LAST,
         completion_rate NULLS LAST, buffering_count NULLS LAST, avg_bitrate NULLS LAST,
         city NULLS LAST, ip_address NULLS LAST
LIMIT 5
