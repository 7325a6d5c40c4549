-- Bronze sales: one row per line of a known order, repeats kept, with lineage.
SELECT l.id_ligne AS vente_id, o.id_client AS client_id, l.id_produit AS produit_id,
       CAST(o.date_commande AS TIMESTAMP) AS date_vente, l.quantite,
       CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total, l.created_at,
       TIMESTAMP '2024-07-01 02:00:00' AS ingestion_timestamp, 'PostgreSQL' AS source_system,
       'ventes' AS source_table
FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
