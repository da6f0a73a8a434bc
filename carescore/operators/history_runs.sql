-- The six newest runs with their row counts.
SELECT run_date, CAST(row_number() OVER (ORDER BY run_date DESC) - 1 AS INTEGER) AS recency, count(*) AS rows
FROM score_history GROUP BY run_date
QUALIFY recency < 6
