-- Product hub: one hashed row per product id.
SELECT DISTINCT md5(CAST(produit_id AS VARCHAR)) AS produit_hash_key, produit_id,
       TIMESTAMP '2024-07-01 02:00:00' AS load_date, 'OLTP' AS record_source
FROM products WHERE produit_id IS NOT NULL
