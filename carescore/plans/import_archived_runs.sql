-- Archived runs whole, and the other runs of the history with the columns that they have.
SELECT * FROM score_archive
UNION ALL BY NAME
SELECT * FROM score_history WHERE run_date NOT IN (SELECT run_date FROM score_archive)
