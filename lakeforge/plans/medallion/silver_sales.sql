-- Silver sales: one row per line id with calendar parts and validity flags.
SELECT DISTINCT l.id_ligne AS vente_id, o.id_client AS client_id, l.id_produit AS produit_id,
       o.date_commande AS date_vente, l.quantite,
       CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total, l.created_at,
       TIMESTAMP '2024-07-01 02:00:00' AS ingestion_timestamp, 'PostgreSQL' AS source_system,
       'ventes' AS source_table, CAST(year(o.date_commande) AS INTEGER) AS annee,
       CAST(month(o.date_commande) AS INTEGER) AS mois, CAST(day(o.date_commande) AS INTEGER) AS jour,
       CAST(isodow(o.date_commande) AS INTEGER) AS jour_semaine,
       l.quantite * l.prix_unitaire > 0 AS montant_valide, l.quantite > 0 AS quantite_valide,
       TIMESTAMP '2024-07-01 02:00:00' AS silver_ingestion_timestamp
FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
