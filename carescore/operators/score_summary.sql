-- Headline figures of the current run, one row per category.
WITH cur AS (SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'),
cats AS (SELECT * FROM (VALUES ('Excellent'), ('High'), ('Medium'), ('Low'), ('Very Poor')) t(score_category)),
per AS (SELECT score_category, count(*) AS cnt, avg(CAST(predicted_score AS DECIMAL(20,5))) AS m
        FROM cur GROUP BY 1),
tot AS (SELECT count(*) AS total, avg(CAST(predicted_score AS DECIMAL(20,5))) AS wm FROM cur),
mm AS (SELECT avg(m) AS am FROM per)
SELECT c.score_category, coalesce(p.cnt, 0) AS cnt,
       CASE WHEN t.total = 0 THEN 0.0 ELSE round_even(coalesce(p.cnt, 0) * 100.0 / t.total, 1) END AS pct,
       t.total, coalesce(round_even(CAST(mm.am AS DOUBLE), 1), 0.0) AS avg_score,
       coalesce(round_even(CAST(t.wm AS DOUBLE), 1), 0.0) AS weighted_avg_score
FROM cats c LEFT JOIN per p USING (score_category), tot t, mm
