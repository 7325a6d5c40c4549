-- Sessions of viewers younger than the title's rating allows, by their latest possible birth date.
WITH born AS (
    SELECT user_id, birth_date FROM birth_dates
    WHERE birth_date > DATE '1900-01-01' AND birth_date <= CAST(declared_at AS DATE)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY declared_at DESC, birth_date DESC) = 1),
seen AS (
    SELECT * FROM viewing_sessions WHERE duration_seconds > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC NULLS FIRST, user_id, content_id, session_start) = 1),
aged AS (
    SELECT s.id AS viewing_session_id, s.user_id, s.content_id, s.session_start, c.content_rating,
           CAST(date_sub('year', b.birth_date, CAST(s.session_start AS DATE)) AS INTEGER) AS age
    FROM seen s JOIN content c ON c.id = s.content_id JOIN born b ON b.user_id = s.user_id
    WHERE CAST(s.session_start AS DATE) >= b.birth_date)
SELECT * FROM aged WHERE age < CASE content_rating WHEN 'R' THEN 17 WHEN 'NC-17' THEN 18 END
