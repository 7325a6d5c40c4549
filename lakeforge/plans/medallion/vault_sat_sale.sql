-- Sale satellite: one row per sale line with its date, quantity and amount.
WITH s AS (
    SELECT DISTINCT l.id_ligne AS vente_id, o.id_client AS client_id, l.id_produit AS produit_id,
           o.date_commande AS date_vente, l.quantite,
           CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande)
SELECT md5(coalesce(length(CAST(vente_id AS VARCHAR)) || ':' || CAST(vente_id AS VARCHAR), '~')
           || coalesce(length(CAST(client_id AS VARCHAR)) || ':' || CAST(client_id AS VARCHAR), '~')
           || coalesce(length(CAST(produit_id AS VARCHAR)) || ':' || CAST(produit_id AS VARCHAR), '~')) AS vente_hash_key,
       TIMESTAMP '2024-07-01 02:00:00' AS load_date, date_vente, quantite, montant_total,
       CAST(NULL AS TIMESTAMP) AS load_end_date, 'OLTP' AS record_source,
       md5(coalesce(length(strftime(date_vente, '%Y-%m-%d')) || ':' || strftime(date_vente, '%Y-%m-%d'), '~')
           || coalesce(length(CAST(quantite AS VARCHAR)) || ':' || CAST(quantite AS VARCHAR), '~')
           || coalesce(length(CAST(montant_total AS VARCHAR)) || ':' || CAST(montant_total AS VARCHAR), '~')) AS hash_diff
FROM s
