-- Row counts of the six vault tables after loading every batch.
WITH d AS (SELECT DISTINCT * FROM customer_extracts),
n AS (SELECT client_id, extract_date, count(*) AS rows_in_extract FROM d GROUP BY ALL),
acc AS (SELECT d.* FROM d JOIN n USING (client_id, extract_date) WHERE rows_in_extract = 1),
h AS (SELECT client_id, extract_date,
             md5(coalesce(length(nom) || ':' || nom, '~') || coalesce(length(prenom) || ':' || prenom, '~')
                 || coalesce(length(email) || ':' || email, '~') || coalesce(length(ville) || ':' || ville, '~')
                 || coalesce(length(segment) || ':' || segment, '~')) AS hash_diff
      FROM acc),
c AS (SELECT *, lag(hash_diff) OVER (PARTITION BY client_id ORDER BY extract_date) AS prev FROM h),
sales AS (SELECT DISTINCT l.id_ligne FROM order_lines l JOIN shop_orders o ON o.id_commande = l.id_commande)
SELECT 'hub_client' AS table_name, CAST(count(DISTINCT client_id) AS BIGINT) AS row_count FROM customer_extracts
UNION ALL SELECT 'hub_produit', CAST(count(DISTINCT produit_id) AS BIGINT) FROM products
UNION ALL SELECT 'link_vente', CAST(count(*) AS BIGINT) FROM sales
UNION ALL SELECT 'sat_client', CAST(count(*) AS BIGINT) FROM c WHERE prev IS NULL OR prev <> hash_diff
UNION ALL SELECT 'sat_produit', CAST(count(DISTINCT produit_id) AS BIGINT) FROM products
UNION ALL SELECT 'sat_vente', CAST(count(*) AS BIGINT) FROM sales
