-- Viewers per episode, those who also saw the next episode, and those who saw no later one.
WITH e AS (
    SELECT tv_show_id, id, season_number, episode_number, CAST(row_number() OVER (
        PARTITION BY tv_show_id ORDER BY season_number, episode_number, id) AS INTEGER) AS position
    FROM episodes),
v AS (
    SELECT DISTINCT e.tv_show_id, e.position, w.user_id
    FROM episode_viewing w JOIN e ON e.id = w.episode_id WHERE w.duration_watched > 0),
last AS (SELECT tv_show_id, user_id, max(position) AS position FROM v GROUP BY 1, 2)
SELECT tv_show_id, position, id AS episode_id, season_number, episode_number,
       (SELECT count(*) FROM v WHERE v.tv_show_id = e.tv_show_id AND v.position = e.position) AS viewers,
       (SELECT count(*) FROM v JOIN v n ON n.user_id = v.user_id AND n.tv_show_id = v.tv_show_id AND n.position = v.position + 1
        WHERE v.tv_show_id = e.tv_show_id AND v.position = e.position) AS continued_viewers,
       (SELECT count(*) FROM last l WHERE l.tv_show_id = e.tv_show_id AND l.position = e.position) AS stopped_viewers
FROM e
