-- Category counts on the first page of 50, with its first and last row numbers.
WITH m AS (SELECT *, row_number() OVER (ORDER BY predicted_score, userid) AS position, count(*) OVER () AS n
           FROM (SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'))
SELECT score_category, count(*) AS cnt, CAST(1 AS BIGINT) AS first_row, least(CAST(50 AS BIGINT), max(n)) AS last_row
FROM m WHERE position <= 50 GROUP BY score_category
