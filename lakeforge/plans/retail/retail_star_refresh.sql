-- Rows of the refreshed star: facts without a customer, product or calendar day are set aside.
WITH f AS (
    SELECT o.id_client IN (SELECT client_id FROM customer_extracts)
           AND l.id_produit IN (SELECT produit_id FROM products)
           AND o.date_commande BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' AS resolved
    FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande)
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT client_id) AS BIGINT) AS row_count FROM customer_extracts
UNION ALL SELECT 'dim_product', CAST(count(DISTINCT produit_id) AS BIGINT) FROM products
UNION ALL SELECT 'dim_calendar', CAST(1096 AS BIGINT)
UNION ALL SELECT 'fact_sales', CAST(count(*) FILTER (WHERE resolved) AS BIGINT) FROM f
UNION ALL SELECT 'fact_sales_rejects', CAST(count(*) FILTER (WHERE resolved IS NOT TRUE) AS BIGINT) FROM f
