-- Call and drill-down ticket fault rows of the Very Poor cohort, values as stored.
SELECT userid, 'call' AS source, master_fault_type AS fault_type, sub_fault_type FROM call_records WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
UNION ALL
SELECT userid, 'ticket', fault_types, sub_fault_types FROM ticket_faults WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
