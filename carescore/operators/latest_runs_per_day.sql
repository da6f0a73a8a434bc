-- Last run of each of the five latest run days up to 2026-07-01.
SELECT CAST(run_date AS DATE) AS run_day, max(run_date) AS run_date
FROM score_history WHERE CAST(run_date AS DATE) <= DATE '2026-07-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 5
