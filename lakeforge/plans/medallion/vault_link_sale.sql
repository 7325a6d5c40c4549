-- Sale link: hash of (sale, customer, product), length-prefixed, NULL as '~'.
WITH s AS (
    SELECT DISTINCT l.id_ligne AS vente_id, o.id_client AS client_id, l.id_produit AS produit_id
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande)
SELECT md5(coalesce(length(CAST(vente_id AS VARCHAR)) || ':' || CAST(vente_id AS VARCHAR), '~')
           || coalesce(length(CAST(client_id AS VARCHAR)) || ':' || CAST(client_id AS VARCHAR), '~')
           || coalesce(length(CAST(produit_id AS VARCHAR)) || ':' || CAST(produit_id AS VARCHAR), '~')) AS vente_hash_key,
       md5(CAST(client_id AS VARCHAR)) AS client_hash_key,
       md5(CAST(produit_id AS VARCHAR)) AS produit_hash_key, vente_id,
       TIMESTAMP '2024-07-01 02:00:00' AS load_date, 'OLTP' AS record_source
FROM s
