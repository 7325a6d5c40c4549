-- Order lines with their order's customer and date.
SELECT l.id_ligne, l.id_commande, l.id_produit, l.quantite, l.prix_unitaire,
       o.id_client, o.date_commande
FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
