-- Every measure per day and category over the default 90 days, from the last run of each day.
WITH runs AS (SELECT max(run_date) AS run_date FROM score_archive
              WHERE CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' GROUP BY CAST(run_date AS DATE)),
picked AS (SELECT CAST(run_date AS DATE) AS period, score_category,
                  CAST(COLUMNS(* EXCLUDE (userid, run_date, score_category)) AS DOUBLE) FROM score_archive SEMI JOIN runs USING (run_date)),
long AS (FROM picked UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (period, score_category)))))
SELECT period, score_category, measure, count(*) AS customers,
       sum(CASE WHEN v IS NULL OR CAST(v AS VARCHAR) = 'nan' THEN 0 ELSE v END) AS total, total / count(*) AS mean
FROM long GROUP BY 1, 2, 3
