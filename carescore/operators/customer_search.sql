-- The 100 worst-scored current-run customers whose id contains '00001', and the match count.
SELECT CAST(row_number() OVER (ORDER BY predicted_score, userid) AS BIGINT) AS rank, userid, predicted_score,
       score_category, count(*) OVER () AS match_count
FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND contains(lower(userid), '00001')
QUALIFY rank <= 100
