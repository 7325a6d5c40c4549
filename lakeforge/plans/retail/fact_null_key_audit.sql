-- Facts whose customer, product or date lookup failed.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE o.id_client NOT IN (SELECT client_id FROM customer_extracts)) AS BIGINT) AS null_client_keys,
       CAST(count(*) FILTER (WHERE l.id_produit NOT IN (SELECT produit_id FROM products)) AS BIGINT) AS null_product_keys,
       CAST(count(*) FILTER (WHERE o.date_commande NOT BETWEEN DATE '2022-01-01' AND DATE '2024-12-31') AS BIGINT) AS null_date_keys
FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
