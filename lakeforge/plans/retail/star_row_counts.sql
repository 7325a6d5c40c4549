-- Row counts of the star's tables.
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT client_id) AS BIGINT) AS row_count FROM customer_extracts
UNION ALL SELECT 'dim_product', CAST(count(DISTINCT produit_id) AS BIGINT) FROM products
UNION ALL SELECT 'dim_calendar', CAST(1096 AS BIGINT)
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT)
          FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande
