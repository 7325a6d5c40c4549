-- Mean basket per customer: revenue over distinct orders with lines.
WITH g AS (
    SELECT o.id_client,
           CAST(count(DISTINCT l.id_commande) AS BIGINT) AS nb_commandes,
           CAST(sum(l.quantite * l.prix_unitaire) AS DECIMAL(38,2)) AS chiffre_affaires
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
    GROUP BY o.id_client)
SELECT id_client, nb_commandes, chiffre_affaires,
       CAST(CAST(sign(chiffre_affaires * 100) * ((2 * abs(CAST(chiffre_affaires * 100 AS HUGEINT)) + nb_commandes)
                 // (2 * nb_commandes)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS panier_moyen
FROM g
