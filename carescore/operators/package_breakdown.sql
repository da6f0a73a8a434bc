-- The 24 most common plans of the Very Poor cohort, then the remainder.
WITH named AS (SELECT * FROM (SELECT planname AS package, count(DISTINCT userid) AS cnt FROM subscriber_plans WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND planname IS NOT NULL GROUP BY 1) WHERE package IS DISTINCT FROM 'Unknown' QUALIFY row_number() OVER (ORDER BY cnt DESC, package) <= 24),
rem AS (SELECT 'Unknown' AS package, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows
