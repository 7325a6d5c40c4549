-- The day with the most revenue, the earliest among ties.
WITH s AS (
    SELECT DISTINCT l.id_ligne, o.date_commande AS d,
           CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande)
SELECT d AS date, CAST(sum(montant_total) AS DECIMAL(22,2)) AS ca_total, CAST(count(*) AS BIGINT) AS nb_ventes
FROM s GROUP BY d ORDER BY ca_total DESC, d LIMIT 1
