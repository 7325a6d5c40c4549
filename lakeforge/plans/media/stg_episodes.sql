-- Episodes with the id renamed.
SELECT id AS episode_id, tv_show_id, season_number, episode_number, title, duration_minutes,
       release_date, director, imdb_rating, description, _loaded_at FROM episodes
