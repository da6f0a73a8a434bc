-- Customers per category at the last run of each of the five latest run days.
SELECT r.run_day AS period, h.score_category, count(*) AS cnt
FROM score_history h JOIN (SELECT CAST(run_date AS DATE) AS run_day, max(run_date) AS run_date
FROM score_history WHERE CAST(run_date AS DATE) <= DATE '2026-07-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 5) r ON h.run_date = r.run_date
GROUP BY 1, 2
