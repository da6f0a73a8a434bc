-- Score lookups for every directory customer.
SELECT s.customer_id AS user_id, h.userid IS NOT NULL AS found, round_even(h.predicted_score, 2) AS score,
       h.score_category, strftime(h.run_date, '%Y-%m-%d %H:%M:%S') AS last_updated
FROM subscribers s LEFT JOIN (SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history)) h ON h.userid = s.customer_id
