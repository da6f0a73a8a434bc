-- Very Poor customers against all customers at each trend point.
SELECT r.run_day AS period, count(*) FILTER (WHERE h.score_category = 'Very Poor') AS selected_count,
       count(*) AS total_count,
       round_even(count(*) FILTER (WHERE h.score_category = 'Very Poor') * 100.0 / count(*), 1) AS pct
FROM score_history h JOIN (SELECT CAST(run_date AS DATE) AS run_day, max(run_date) AS run_date
FROM score_history WHERE CAST(run_date AS DATE) <= DATE '2026-07-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 5) r ON h.run_date = r.run_date
GROUP BY 1
