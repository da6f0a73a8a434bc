-- Very Poor customers of the current run.
SELECT * FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
