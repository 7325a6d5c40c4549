-- Sessions whose title is a tv_show.
SELECT * FROM viewing_sessions s
WHERE EXISTS (SELECT 1 FROM content c WHERE c.id = s.content_id AND c.content_type = 'tv_show')
