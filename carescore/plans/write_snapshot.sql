-- The newest run of the history, as published.
SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history)
