-- Version 1 of every customer of the earliest extract (ids on differing rows left out).
WITH e AS (SELECT DISTINCT * FROM customer_extracts
           WHERE extract_date = (SELECT min(extract_date) FROM customer_extracts)),
ok AS (SELECT * FROM e WHERE client_id IN (SELECT client_id FROM e GROUP BY client_id HAVING count(*) = 1))
SELECT CAST(row_number() OVER (ORDER BY client_id) AS BIGINT) AS client_key, client_id, nom, prenom,
       email, ville, segment, extract_date AS date_debut, CAST(NULL AS DATE) AS date_fin,
       TRUE AS est_courant, 1 AS version, TIMESTAMP '2024-07-01 02:00:00' AS date_chargement
FROM ok
