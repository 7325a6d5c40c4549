-- Searches per term, each looked up among the sessions of its user.
WITH q AS (
    SELECT DISTINCT ON (id) *, trim(regexp_replace(lower(query_text), '[ \t\r\n]+', ' ', 'g')) AS term FROM search_queries)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS searchers,
       count_if(results_count = 0) AS empty_searches, count(clicked_content_id) AS clicked_searches,
       count_if(EXISTS (SELECT 1 FROM viewing_sessions s
                        WHERE s.user_id = q.user_id AND s.content_id = q.clicked_content_id AND s.duration_seconds > 0
                          AND s.session_start >= q.search_date AND s.session_start < q.search_date + INTERVAL 7 DAY)) AS watched_searches
FROM q GROUP BY term
