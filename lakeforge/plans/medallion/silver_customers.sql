-- Silver customers: one row per customer of the latest extract, text normalised
-- (first names title-cased word by word on spaces), e-mail validity flagged.
WITH b AS (SELECT * FROM customer_extracts
           WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)),
one AS (SELECT *, row_number() OVER (
            PARTITION BY client_id
            ORDER BY updated_at DESC NULLS LAST, nom NULLS LAST, prenom NULLS LAST,
                     email NULLS LAST, ville NULLS LAST, segment NULLS LAST,
                     date_inscription NULLS LAST, created_at NULLS LAST) AS rn
        FROM b)
SELECT client_id, extract_date, upper(trim(nom, ' ')) AS nom,
       array_to_string(list_transform(string_split(lower(trim(prenom, ' ')), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS prenom,
       lower(trim(email, ' ')) AS email, upper(trim(ville, ' ')) AS ville,
       upper(trim(segment, ' ')) AS segment, date_inscription, created_at, updated_at,
       TIMESTAMP '2024-07-01 02:00:00' AS ingestion_timestamp, 'PostgreSQL' AS source_system,
       'clients' AS source_table,
       regexp_matches(lower(trim(email, ' ')), '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$') AS email_valide,
       TIMESTAMP '2024-07-01 02:00:00' AS silver_ingestion_timestamp
FROM one WHERE rn = 1
