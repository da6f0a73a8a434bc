-- All drill-down tabs of the Very Poor cohort in one long table.
SELECT 'service' AS tab, service AS label, CAST(cnt AS BIGINT) AS cnt FROM (WITH named AS (SELECT * FROM (SELECT primary_service AS service, count(*) AS cnt FROM (SELECT userid, service AS primary_service, sum(n) OVER (PARTITION BY userid) AS fault_rows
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
UNION ALL SELECT 'fault', fault_type, cnt FROM (WITH fu AS (SELECT userid, 'call' AS source, master_fault_type AS fault_type, sub_fault_type FROM call_records WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')
      UNION ALL SELECT userid, 'ticket', fault_types, sub_fault_types FROM ticket_faults WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')),
base AS (SELECT count(DISTINCT userid) AS n FROM fu),
modal AS (SELECT userid, fault_type FROM (SELECT userid, fault_type, count(*) AS c FROM fu WHERE fault_type IS NOT NULL GROUP BY 1, 2)
          QUALIFY row_number() OVER (PARTITION BY userid ORDER BY c DESC, fault_type) = 1),
named AS (SELECT fault_type, count(*) AS cnt FROM modal WHERE fault_type <> 'Unknown' GROUP BY 1),
expected AS (SELECT CASE WHEN n = 0 THEN (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) ELSE n END AS e FROM base),
rem AS (SELECT 'Unknown' AS fault_type, (SELECT e FROM expected) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT fault_type, cnt, 0 AS o FROM named UNION ALL SELECT fault_type, cnt, 1 FROM rem WHERE cnt > 0)
SELECT fault_type, cnt FROM allrows QUALIFY row_number() OVER (ORDER BY o, cnt DESC, fault_type) <= 20)
UNION ALL SELECT 'city', label, selected_cnt FROM (WITH named AS (SELECT * FROM (SELECT city AS label, count(*) AS selected_cnt FROM subscribers WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city IS NOT NULL GROUP BY 1) WHERE label IS DISTINCT FROM 'Unknown' ),
rem AS (SELECT 'Unknown' AS label, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(selected_cnt), 0) FROM named) AS selected_cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE selected_cnt > 0)
SELECT label, selected_cnt, round_even(selected_cnt * 100.0 / sum(selected_cnt) OVER (), 1) AS pct FROM allrows)
UNION ALL SELECT 'package', package, cnt FROM (WITH named AS (SELECT * FROM (SELECT planname AS package, count(DISTINCT userid) AS cnt FROM subscriber_plans WHERE userid IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND planname IS NOT NULL GROUP BY 1) WHERE package IS DISTINCT FROM 'Unknown' QUALIFY row_number() OVER (ORDER BY cnt DESC, package) <= 24),
rem AS (SELECT 'Unknown' AS package, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows)
UNION ALL SELECT 'hardware', hardware, cnt FROM (WITH named AS (SELECT * FROM (SELECT hardware_name AS hardware, count(*) AS cnt FROM subscriber_equipment WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND upper(hardware_category) LIKE '%ONT%' AND hardware_name IS NOT NULL GROUP BY 1) WHERE hardware IS DISTINCT FROM 'Unknown' QUALIFY row_number() OVER (ORDER BY cnt DESC, hardware) <= 19),
rem AS (SELECT 'Unknown' AS hardware, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows)
UNION ALL SELECT 'install_year', install_year, cnt FROM (WITH named AS (SELECT * FROM (SELECT lpad(CAST(year(activation_datetime) AS VARCHAR), 4, '0') AS install_year, count(DISTINCT customer_id) AS cnt FROM subscriber_lifecycle WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND activation_type = 'New Customer' AND activation_datetime IS NOT NULL GROUP BY 1) WHERE install_year IS DISTINCT FROM 'Unknown' ),
rem AS (SELECT 'Unknown' AS install_year, (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT coalesce(sum(cnt), 0) FROM named) AS cnt),
allrows AS (SELECT * FROM named UNION ALL SELECT * FROM rem WHERE cnt > 0)
SELECT * FROM allrows)
