-- Recomputed order totals from the lines; 0 for orders without lines.
SELECT o.id_commande,
       CAST(coalesce(sum(l.quantite * l.prix_unitaire), 0) AS DECIMAL(38,2)) AS montant_total,
       CAST(count(l.id_commande) AS BIGINT) AS nb_lignes
FROM (SELECT DISTINCT id_commande FROM shop_orders) o
LEFT JOIN order_lines l ON l.id_commande = o.id_commande
GROUP BY o.id_commande
