-- Catalogue with the id renamed and tags dropped.
SELECT id AS content_id, title, content_type, genre, subgenre, release_year, duration_minutes,
       director, main_actor, imdb_rating, content_rating, is_original, added_date,
       available_countries, description, _loaded_at
FROM content
