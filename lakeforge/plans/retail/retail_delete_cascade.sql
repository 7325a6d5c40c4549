-- Rows before and after deleting orders without a living customer and lines without product or order.
WITH living AS (SELECT client_id FROM customer_extracts
                WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)),
orders_left AS (SELECT * FROM shop_orders WHERE id_client IN (SELECT client_id FROM living))
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_before, (SELECT count(*) FROM products) AS rows_after
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM orders_left)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM order_lines WHERE id_produit IN (SELECT produit_id FROM products)
                                           AND id_commande IN (SELECT id_commande FROM orders_left))
