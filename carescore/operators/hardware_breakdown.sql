-- The 19 most common terminal devices of the Very Poor cohort, then the remainder.
WITH named AS (SELECT * FROM (SELECT hardware_name AS hardware, count(*) AS cnt FROM subscriber_equipment WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND upper(hardware_category) LIKE '%ONT%' AND hardware_name IS NOT NULL GROUP BY 1) WHERE hardware IS DISTINCT FROM 'Unknown' QUALIFY row_number() OVER (ORDER BY cnt DESC, hardware) <= 19),
rem AS (SELECT 'Unknown' AS hardware, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows
