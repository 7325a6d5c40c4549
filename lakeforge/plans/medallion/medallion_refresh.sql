-- Row counts of every table the lakehouse refresh writes.
WITH latest AS (SELECT * FROM customer_extracts
                WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)),
sales AS (SELECT l.id_ligne, o.date_commande FROM order_lines l
          JOIN shop_orders o ON o.id_commande = l.id_commande),
days AS (SELECT count(DISTINCT date_commande) AS n FROM sales)
SELECT layer, table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'bronze' AS layer, 'bronze_clients' AS table_name, (SELECT count(*) FROM latest) AS row_count
  UNION ALL SELECT 'bronze', 'bronze_produits', (SELECT count(*) FROM products)
  UNION ALL SELECT 'bronze', 'bronze_ventes', (SELECT count(*) FROM sales)
  UNION ALL SELECT 'silver', 'silver_customers', (SELECT count(DISTINCT client_id) FROM latest)
  UNION ALL SELECT 'silver', 'silver_products', (SELECT count(DISTINCT produit_id) FROM products)
  UNION ALL SELECT 'silver', 'silver_sales', (SELECT count(DISTINCT id_ligne) FROM sales)
  UNION ALL SELECT 'gold', 'gold_daily_sales', (SELECT n FROM days)
  UNION ALL SELECT 'report', 'gold_global_kpis', 1
  UNION ALL SELECT 'report', 'gold_period', 1
  UNION ALL SELECT 'report', 'top_revenue_days', (SELECT least(n, 5) FROM days)
  UNION ALL SELECT 'report', 'best_revenue_day', (SELECT least(n, 1) FROM days)
  UNION ALL SELECT 'report', 'busiest_day', (SELECT least(n, 1) FROM days))
