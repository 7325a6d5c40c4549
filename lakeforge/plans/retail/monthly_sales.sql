-- Revenue, sales count and mean line amount per month with sales.
WITH f AS (
    SELECT o.date_commande AS d,
           CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
    WHERE o.date_commande BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'),
g AS (
    SELECT CAST(year(d) AS INTEGER) AS annee, CAST(month(d) AS INTEGER) AS mois,
           CAST(sum(montant_total) AS DECIMAL(38,2)) AS chiffre_affaires,
           CAST(count(*) AS BIGINT) AS nombre_ventes,
           CAST(sum(montant_total) * 100 AS HUGEINT) AS cents
    FROM f GROUP BY 1, 2)
SELECT annee, mois,
       ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août',
        'Septembre', 'Octobre', 'Novembre', 'Décembre'][mois] AS nom_mois,
       chiffre_affaires, nombre_ventes,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + nombre_ventes) // (2 * nombre_ventes))
                 AS DECIMAL(38,2)) * 0.01 AS DECIMAL(16,2)) AS panier_moyen
FROM g ORDER BY annee, mois
