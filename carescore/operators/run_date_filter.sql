-- History rows with run date in the default 90-day range.
SELECT * FROM score_history WHERE CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'
