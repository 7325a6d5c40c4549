-- Product satellite: one row per product, hash of name, category and the two
-- prices written with two decimals.
SELECT md5(CAST(produit_id AS VARCHAR)) AS produit_hash_key,
       TIMESTAMP '2024-07-01 02:00:00' AS load_date, nom_produit, categorie, prix_unitaire,
       cout_achat, CAST(NULL AS TIMESTAMP) AS load_end_date, 'OLTP' AS record_source,
       md5(coalesce(length(nom_produit) || ':' || nom_produit, '~')
           || coalesce(length(categorie) || ':' || categorie, '~')
           || coalesce(length(CAST(prix_unitaire AS VARCHAR)) || ':' || CAST(prix_unitaire AS VARCHAR), '~')
           || coalesce(length(CAST(cout_achat AS VARCHAR)) || ':' || CAST(cout_achat AS VARCHAR), '~')) AS hash_diff
FROM products
