-- Each customer's newest history row.
SELECT * FROM score_history QUALIFY row_number() OVER (PARTITION BY userid ORDER BY run_date DESC) = 1
