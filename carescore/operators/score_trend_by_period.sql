-- Customers per category per day over the default 90 days, from the last run of each day.
WITH runs AS (SELECT CAST(run_date AS DATE) AS period, max(run_date) AS run_date FROM score_history
              WHERE CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' GROUP BY 1)
SELECT r.period, h.score_category, count(*) AS cnt
FROM score_history h JOIN runs r ON h.run_date = r.run_date GROUP BY 1, 2
