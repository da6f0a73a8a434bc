-- The first page of 50 current-run customers, worst score first, with the match count.
SELECT CAST(row_number() OVER (ORDER BY predicted_score, userid) AS BIGINT) AS position, userid, total_calls,
       total_tickets, total_outages, total_activities, predicted_score, score_category, run_date,
       count(*) OVER () AS match_count
FROM (SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01')
QUALIFY position <= 50
