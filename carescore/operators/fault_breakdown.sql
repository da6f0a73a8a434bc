-- The 20 most common primary fault types of the Very Poor cohort, Unknown ranked last.
WITH fu AS (SELECT userid, 'call' AS source, master_fault_type AS fault_type, sub_fault_type FROM call_records WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
      UNION ALL SELECT userid, 'ticket', fault_types, sub_fault_types FROM ticket_faults WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')),
base AS (SELECT count(DISTINCT userid) AS n FROM fu),
modal AS (SELECT userid, fault_type FROM (SELECT userid, fault_type, count(*) AS c FROM fu WHERE fault_type IS NOT NULL GROUP BY 1, 2)
          QUALIFY row_number() OVER (PARTITION BY userid ORDER BY c DESC, fault_type) = 1),
named AS (SELECT fault_type, count(*) AS cnt FROM modal WHERE fault_type <> 'Unknown' GROUP BY 1),
expected AS (SELECT CASE WHEN n = 0 THEN (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) ELSE n END AS e FROM base),
rem AS (SELECT 'Unknown' AS fault_type, (SELECT e FROM expected) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT fault_type, cnt, 0 AS o FROM named UNION ALL SELECT fault_type, cnt, 1 FROM rem WHERE cnt > 0)
SELECT fault_type, cnt FROM allrows QUALIFY row_number() OVER (ORDER BY o, cnt DESC, fault_type) <= 20
