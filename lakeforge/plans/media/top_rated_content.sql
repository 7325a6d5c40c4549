-- The hundred titles with the highest catalogue score, NULL scores first.
SELECT CAST(row_number() OVER (ORDER BY imdb_rating DESC NULLS FIRST, id) AS INTEGER) AS rank,
       id, title, content_type, imdb_rating
FROM content ORDER BY imdb_rating DESC NULLS FIRST, id LIMIT 100
