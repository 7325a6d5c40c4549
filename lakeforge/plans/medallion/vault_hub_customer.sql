-- Customer hub: one hashed row per id, dated by its first extract.
SELECT md5(CAST(client_id AS VARCHAR)) AS client_hash_key, client_id,
       CAST(min(extract_date) AS TIMESTAMP) AS load_date, 'OLTP' AS record_source
FROM customer_extracts WHERE client_id IS NOT NULL GROUP BY client_id
