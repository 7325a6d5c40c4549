-- The ten products with the largest quantity sold.
WITH prod AS (
    SELECT produit_id, nom_produit, categorie,
           row_number() OVER (ORDER BY produit_id) AS id_produit_dim
    FROM (SELECT *, row_number() OVER (PARTITION BY produit_id ORDER BY updated_at DESC NULLS LAST,
                                      nom_produit NULLS LAST, categorie NULLS LAST) AS rn
          FROM products) WHERE rn = 1),
g AS (
    SELECT p.id_produit_dim, p.nom_produit, p.categorie, sum(l.quantite) AS q,
           sum(CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2))) AS ca,
           CAST(sum(l.prix_unitaire) * 100 AS HUGEINT) AS cents, count(*) AS n
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
    JOIN prod p ON p.produit_id = l.id_produit
    GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY q DESC, id_produit_dim) AS INTEGER) AS rang,
       CAST(id_produit_dim AS BIGINT) AS id_produit_dim, nom_produit, categorie,
       CAST(q AS BIGINT) AS quantite_totale_vendue, CAST(ca AS DECIMAL(38,2)) AS chiffre_affaires,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(14,2)) AS prix_moyen
FROM g ORDER BY q DESC, id_produit_dim LIMIT 10
