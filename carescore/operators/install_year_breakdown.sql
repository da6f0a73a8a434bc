-- Very Poor cohort customers per new-customer activation year, then the remainder.
WITH named AS (SELECT * FROM (SELECT lpad(CAST(year(activation_datetime) AS VARCHAR), 4, '0') AS install_year, count(DISTINCT customer_id) AS cnt FROM subscriber_lifecycle WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND activation_type = 'New Customer' AND activation_datetime IS NOT NULL GROUP BY 1) WHERE install_year IS DISTINCT FROM 'Unknown' ),
rem AS (SELECT 'Unknown' AS install_year, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows
