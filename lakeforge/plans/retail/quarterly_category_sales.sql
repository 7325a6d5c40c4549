-- Revenue and quantity per year, quarter and product category.
WITH prod AS (
    SELECT produit_id, categorie, row_number() OVER (
        PARTITION BY produit_id
        ORDER BY updated_at DESC NULLS LAST, nom_produit ASC NULLS LAST,
                 categorie ASC NULLS LAST) AS rn
    FROM products)
SELECT CAST(year(o.date_commande) AS INTEGER) AS annee,
       CAST(quarter(o.date_commande) AS INTEGER) AS trimestre,
       p.categorie,
       CAST(sum(CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS chiffre_affaires,
       CAST(sum(l.quantite) AS BIGINT) AS quantite_vendue
FROM order_lines l
JOIN shop_orders o ON o.id_commande = l.id_commande
JOIN prod p ON p.produit_id = l.id_produit AND p.rn = 1
WHERE o.date_commande BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3
ORDER BY annee, trimestre, chiffre_affaires DESC, categorie ASC NULLS LAST
