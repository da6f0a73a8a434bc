-- For master fault 'No Internet', the Very Poor cohort's primary sub-faults, Unknown last, first 20 rows.
WITH fu AS (SELECT userid, 'call' AS source, master_fault_type AS fault_type, sub_fault_type FROM call_records WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
      UNION ALL SELECT userid, 'ticket', fault_types, sub_fault_types FROM ticket_faults WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')),
base AS (SELECT DISTINCT userid FROM fu WHERE fault_type = 'No Internet'),
v AS (SELECT userid, sub_fault_type AS s FROM fu
      WHERE fault_type = 'No Internet' AND sub_fault_type IS NOT NULL AND sub_fault_type <> 'nan'),
modal AS (SELECT userid, s FROM (SELECT userid, s, count(*) AS c FROM v GROUP BY 1, 2)
          QUALIFY row_number() OVER (PARTITION BY userid ORDER BY c DESC, s) = 1),
named AS (SELECT s AS sub_fault_type, count(*) AS cnt FROM modal WHERE s <> 'Unknown' GROUP BY 1),
rem AS (SELECT 'Unknown' AS sub_fault_type, (SELECT count(*) FROM base) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT sub_fault_type, cnt, 0 AS o FROM named UNION ALL SELECT sub_fault_type, cnt, 1 FROM rem WHERE cnt > 0)
SELECT sub_fault_type, cnt FROM allrows QUALIFY row_number() OVER (ORDER BY o, cnt DESC, sub_fault_type) <= 20
