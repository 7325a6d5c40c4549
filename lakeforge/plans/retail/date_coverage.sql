-- First and last calendar day that carries sales facts.
WITH d AS (SELECT o.date_commande AS d FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
           WHERE o.date_commande BETWEEN DATE '2022-01-01' AND DATE '2024-12-31')
SELECT 'Min Date' AS metric, min(d) AS date_value FROM d
UNION ALL SELECT 'Max Date', max(d) FROM d
