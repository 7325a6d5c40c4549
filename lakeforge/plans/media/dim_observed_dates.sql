-- Every day on which a raw session started.
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, strftime(d, '%Y-%m-%d') AS date_string
FROM (SELECT DISTINCT CAST(session_start AS DATE) AS d FROM viewing_sessions
      WHERE session_start IS NOT NULL) ORDER BY d
