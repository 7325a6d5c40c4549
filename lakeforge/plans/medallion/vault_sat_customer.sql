-- Customer satellite: a row whenever the hash of the five attributes changes
-- between accepted extracts; the end date is the next row's load date.
WITH d AS (SELECT DISTINCT * FROM customer_extracts),
n AS (SELECT client_id, extract_date, count(*) AS rows_in_extract FROM d GROUP BY ALL),
acc AS (SELECT d.* FROM d JOIN n USING (client_id, extract_date) WHERE rows_in_extract = 1),
h AS (SELECT *, md5(coalesce(length(nom) || ':' || nom, '~') || coalesce(length(prenom) || ':' || prenom, '~')
                    || coalesce(length(email) || ':' || email, '~') || coalesce(length(ville) || ':' || ville, '~')
                    || coalesce(length(segment) || ':' || segment, '~')) AS hash_diff
      FROM acc),
c AS (SELECT *, lag(hash_diff) OVER (PARTITION BY client_id ORDER BY extract_date) AS prev FROM h)
SELECT md5(CAST(client_id AS VARCHAR)) AS client_hash_key, CAST(extract_date AS TIMESTAMP) AS load_date,
       nom, prenom, email, ville, segment,
       CAST(lead(extract_date) OVER (PARTITION BY client_id ORDER BY extract_date) AS TIMESTAMP) AS load_end_date,
       'OLTP' AS record_source, hash_diff
FROM c WHERE prev IS NULL OR prev <> hash_diff
