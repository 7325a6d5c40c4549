-- Gold daily sales over silver sales (one row per sale line id).
WITH s AS (
    SELECT DISTINCT l.id_ligne, o.date_commande AS d, l.quantite,
           CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande),
g AS (
    SELECT d, count(*) AS n, sum(montant_total) AS ca, sum(quantite) AS q,
           CAST(sum(montant_total) * 100 AS HUGEINT) AS cents
    FROM s GROUP BY d)
SELECT d AS date, CAST(n AS BIGINT) AS nb_ventes, CAST(ca AS DECIMAL(22,2)) AS ca_total,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(38,6)) * 0.000001
            AS DECIMAL(16,6)) AS panier_moyen,
       CAST(q AS BIGINT) AS quantite_totale
FROM g ORDER BY d
