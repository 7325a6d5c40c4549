-- Values outside the allowed lists, with their row counts.
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'users' AS table_name, 'age_group' AS column_name, age_group AS value FROM users WHERE age_group NOT IN ('13-17', '18-24', '25-34', '35-44', '45-54', '55+')
  UNION ALL SELECT 'users', 'subscription_plan', subscription_plan FROM users WHERE subscription_plan NOT IN ('free_trial', 'basic', 'standard', 'premium', 'family')
  UNION ALL SELECT 'content', 'content_type', content_type FROM content WHERE content_type NOT IN ('movie', 'tv_show', 'documentary', 'short_film', 'original')
  UNION ALL SELECT 'content', 'content_rating', content_rating FROM content WHERE content_rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
  UNION ALL SELECT 'viewing_sessions', 'platform', platform FROM viewing_sessions WHERE platform NOT IN ('web', 'mobile_ios', 'mobile_android', 'smart_tv', 'game_console', 'tablet')
  UNION ALL SELECT 'viewing_sessions', 'device_type', device_type FROM viewing_sessions WHERE device_type NOT IN ('desktop', 'laptop', 'phone', 'tablet', 'tv', 'console')
  UNION ALL SELECT 'viewing_sessions', 'quality', quality FROM viewing_sessions WHERE quality NOT IN ('SD', 'HD', 'Full HD', '4K', 'HDR')
  UNION ALL SELECT 'subscription_events', 'event_type', event_type FROM subscription_events WHERE event_type NOT IN ('subscription_start', 'upgrade', 'downgrade', 'cancellation', 'renewal', 'payment_failed'))
GROUP BY 1, 2, 3
