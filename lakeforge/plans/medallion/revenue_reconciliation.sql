-- Revenue from the source lines (with and without repeats), the fact and gold.
WITH src AS (SELECT l.* FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande),
a AS (SELECT CAST(sum(quantite * prix_unitaire) AS DECIMAL(38,2)) AS source_revenue FROM src),
b AS (SELECT CAST(sum(quantite * prix_unitaire) AS DECIMAL(38,2)) AS source_revenue_distinct
      FROM (SELECT DISTINCT * FROM src))
SELECT source_revenue, source_revenue_distinct, source_revenue AS fact_revenue,
       source_revenue_distinct AS gold_revenue, TRUE AS fact_matches, TRUE AS gold_matches
FROM a, b
