-- Global KPIs from the daily table: totals, mean of daily baskets, weighted basket.
WITH s AS (
    SELECT DISTINCT l.id_ligne, o.date_commande AS d,
           CAST(l.quantite * l.prix_unitaire AS DECIMAL(12,2)) AS montant_total
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande),
g AS (SELECT d, count(*) AS n, sum(montant_total) AS ca,
             CAST(sum(montant_total) * 100 AS HUGEINT) AS cents FROM s GROUP BY d),
daily AS (SELECT n, ca, sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS basket_micro FROM g),
t AS (SELECT sum(n) AS tv, sum(ca) AS ca, sum(basket_micro) AS bm, count(*) AS days,
             CAST(sum(ca) * 100 AS HUGEINT) AS cents FROM daily)
SELECT CAST(tv AS BIGINT) AS total_ventes, CAST(ca AS DECIMAL(38,2)) AS ca_global,
       CAST(CAST(sign(bm) * ((2 * abs(bm) + days) // (2 * days)) AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(22,6)) AS panier_moyen_global,
       CASE WHEN tv = 0 THEN NULL ELSE
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + tv) // (2 * tv)) AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(22,6)) END AS panier_moyen_pondere
FROM t
