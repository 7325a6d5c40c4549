-- Status of each customer of the 2025-04-01 extract against the history of the
-- earlier extracts: rejected, new, changed (email, ville or segment) or unchanged.
WITH d AS (SELECT DISTINCT * FROM customer_extracts),
n AS (SELECT client_id, extract_date, count(*) AS rows_in_extract FROM d GROUP BY ALL),
acc AS (SELECT d.* FROM d JOIN n USING (client_id, extract_date) WHERE rows_in_extract = 1),
cur AS (SELECT client_id, email, ville, segment FROM (
          SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY extract_date DESC) AS rk
          FROM acc WHERE extract_date < DATE '2025-04-01') WHERE rk = 1),
e AS (SELECT * FROM n WHERE extract_date = DATE '2025-04-01')
SELECT e.client_id,
       CASE WHEN e.rows_in_extract > 1 THEN 'rejected'
            WHEN c.client_id IS NULL THEN 'new'
            WHEN c.email IS NOT DISTINCT FROM a.email AND c.ville IS NOT DISTINCT FROM a.ville
                 AND c.segment IS NOT DISTINCT FROM a.segment THEN 'unchanged'
            ELSE 'changed' END AS status
FROM e LEFT JOIN acc a ON a.client_id = e.client_id AND a.extract_date = e.extract_date
LEFT JOIN cur c ON c.client_id = e.client_id
