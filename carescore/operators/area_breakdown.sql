-- Very Poor cohort directory rows of its largest city per sector, with the remainder and shares.
WITH named AS (SELECT * FROM (SELECT sector AS label, count(*) AS selected_cnt FROM subscribers WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city = (SELECT city FROM subscribers WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AND sector IS NOT NULL GROUP BY 1) WHERE label IS DISTINCT FROM 'Unknown' ),
rem AS (SELECT 'Unknown' AS label, (SELECT count(*) FROM subscribers WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city = (SELECT city FROM subscribers WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)) - (SELECT coalesce(sum(selected_cnt), 0) FROM named) AS selected_cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE selected_cnt > 0)
SELECT label, selected_cnt, round_even(selected_cnt * 100.0 / sum(selected_cnt) OVER (), 1) AS pct FROM allrows
