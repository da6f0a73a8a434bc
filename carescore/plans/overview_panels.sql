-- The overview panels for the Very Poor category as one long table.
SELECT 'summary' AS panel, CAST(NULL AS DATE) AS period, score_category AS label, CAST(cnt AS BIGINT) AS value
FROM (WITH cur AS (SELECT * FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'),
cats AS (SELECT * FROM (VALUES ('Excellent'), ('High'), ('Medium'), ('Low'), ('Very Poor')) t(score_category)),
per AS (SELECT score_category, count(*) AS cnt, avg(CAST(predicted_score AS DECIMAL(20,5))) AS m
        FROM cur GROUP BY 1),
tot AS (SELECT count(*) AS total, avg(CAST(predicted_score AS DECIMAL(20,5))) AS wm FROM cur),
mm AS (SELECT avg(m) AS am FROM per)
SELECT c.score_category, coalesce(p.cnt, 0) AS cnt,
       CASE WHEN t.total = 0 THEN 0.0 ELSE round_even(coalesce(p.cnt, 0) * 100.0 / t.total, 1) END AS pct,
       t.total, coalesce(round_even(CAST(mm.am AS DOUBLE), 1), 0.0) AS avg_score,
       coalesce(round_even(CAST(t.wm AS DOUBLE), 1), 0.0) AS weighted_avg_score
FROM cats c LEFT JOIN per p USING (score_category), tot t, mm)
UNION ALL SELECT 'trend', period, score_category, cnt FROM (SELECT r.run_day AS period, h.score_category, count(*) AS cnt
FROM score_history h JOIN (SELECT CAST(run_date AS DATE) AS run_day, max(run_date) AS run_date
FROM score_history WHERE CAST(run_date AS DATE) <= DATE '2026-07-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 5) r ON h.run_date = r.run_date
GROUP BY 1, 2)
UNION ALL SELECT 'occurrence', period, 'Very Poor', selected_count FROM (SELECT r.run_day AS period, count(*) FILTER (WHERE h.score_category = 'Very Poor') AS selected_count,
       count(*) AS total_count,
       round_even(count(*) FILTER (WHERE h.score_category = 'Very Poor') * 100.0 / count(*), 1) AS pct
FROM score_history h JOIN (SELECT CAST(run_date AS DATE) AS run_day, max(run_date) AS run_date
FROM score_history WHERE CAST(run_date AS DATE) <= DATE '2026-07-01'
GROUP BY 1 ORDER BY 1 DESC LIMIT 5) r ON h.run_date = r.run_date
GROUP BY 1)
UNION ALL SELECT 'service', NULL, service, cnt FROM (WITH named AS (SELECT * FROM (SELECT primary_service AS service, count(*) AS cnt FROM (SELECT userid, service AS primary_service, sum(n) OVER (PARTITION BY userid) AS fault_rows
FROM (SELECT userid, CASE WHEN f IS NULL OR f = '' OR lower(f) = 'nan' THEN 'Unknown'
     WHEN regexp_matches(upper(f), 'POWER|OPTICAL|LINK|OLT|SWITCH|OUTAGE|FIBER|CUT|SPLICE|DOWN|NODE|GPON') THEN 'Network Issue'
     WHEN regexp_matches(upper(f), 'VOICE|VOIP|CALL|PHONE|RING|DIAL') THEN 'VOIP'
     WHEN regexp_matches(upper(f), 'VIDEO|TV|CHANNEL|CABLE|STB|BOX|JOYBOX|BROADCAST') THEN 'Video'
     WHEN regexp_matches(upper(f), 'VAS|CLOUD|VPN|HOSTEX|CAMERA|NWATCH|DOMAIN|EMAIL') THEN 'VAS'
     ELSE 'Internet' END AS service, count(*) AS n FROM (SELECT userid, master_fault_type AS f FROM call_records UNION ALL SELECT userid, fault_types FROM ticket_faults)
      WHERE userid IS NOT NULL AND f IS NOT NULL AND f <> 'nan' GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY n DESC, service) = 1) WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') GROUP BY 1) WHERE service IS DISTINCT FROM 'Unknown' ),
rem AS (SELECT 'Unknown' AS service, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows)
