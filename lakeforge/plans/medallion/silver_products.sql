-- Silver products: repaired, trimmed, upper-cased names; margin and markup rate.
SELECT produit_id,
       upper(trim(replace(nom_produit, 'MÃ©canique', 'Mécanique'), ' ')) AS nom_produit,
       upper(trim(categorie, ' ')) AS categorie, prix_unitaire, cout_achat, created_at, updated_at,
       TIMESTAMP '2024-07-01 02:00:00' AS ingestion_timestamp, 'PostgreSQL' AS source_system,
       'produits' AS source_table,
       CAST(prix_unitaire - cout_achat AS DECIMAL(11,2)) AS marge,
       CASE WHEN cout_achat > 0 THEN
            CAST(CAST(sign(prix_unitaire - cout_achat)
                      * ((2 * abs(CAST((prix_unitaire - cout_achat) * 1000000 AS HUGEINT)) + CAST(cout_achat * 100 AS HUGEINT))
                         // (2 * CAST(cout_achat * 100 AS HUGEINT))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS taux_marge,
       TIMESTAMP '2024-07-01 02:00:00' AS silver_ingestion_timestamp
FROM products
