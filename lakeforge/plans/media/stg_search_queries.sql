-- Search queries with the id renamed.
SELECT id AS query_id, user_id, query_text, search_date, results_count, clicked_content_id,
       search_filters, session_id, _loaded_at FROM search_queries
