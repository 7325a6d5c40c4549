-- Type 2 customer history over every extract in date order.  Per customer, a
-- version opens at the first accepted extract and wherever the tracked values
-- (email, ville, segment) differ from the previous accepted extract.
WITH d AS (SELECT DISTINCT * FROM customer_extracts),
n AS (SELECT client_id, extract_date, count(*) AS rows_in_extract FROM d GROUP BY ALL),
acc AS (SELECT d.* FROM d JOIN n USING (client_id, extract_date) WHERE rows_in_extract = 1),
p AS (SELECT *, lag(email) OVER w AS pe, lag(ville) OVER w AS pv, lag(segment) OVER w AS ps,
             row_number() OVER w AS rn
      FROM acc WINDOW w AS (PARTITION BY client_id ORDER BY extract_date)),
o AS (SELECT * FROM p WHERE rn = 1 OR pe IS DISTINCT FROM email OR pv IS DISTINCT FROM ville
                           OR ps IS DISTINCT FROM segment),
v AS (SELECT *, lead(extract_date) OVER (PARTITION BY client_id ORDER BY extract_date) AS nxt,
             row_number() OVER (PARTITION BY client_id ORDER BY extract_date) AS version
      FROM o)
SELECT CAST(row_number() OVER (ORDER BY extract_date, client_id) AS BIGINT) AS client_key,
       client_id, nom, prenom, email, ville, segment, extract_date AS date_debut,
       CAST(nxt - 1 AS DATE) AS date_fin, nxt IS NULL AS est_courant,
       CAST(version AS INTEGER) AS version, TIMESTAMP '2024-07-01 02:00:00' AS date_chargement
FROM v
