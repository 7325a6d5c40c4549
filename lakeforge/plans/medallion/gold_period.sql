-- First and last sale day and the number of days with sales.
SELECT min(o.date_commande) AS premier_jour, max(o.date_commande) AS dernier_jour,
       CAST(count(DISTINCT o.date_commande) AS BIGINT) AS nb_jours
FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
