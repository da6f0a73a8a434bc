-- Very Poor cohort customers per gateway against all current-run customers of the gateway.
WITH sel AS (SELECT gateway, sum(n) AS n FROM (
        SELECT coalesce((SELECT g.gateway FROM gateway_rules g WHERE contains(lower(city), lower(g.city_keyword))
                  ORDER BY g.rule_order LIMIT 1), 'Other BNG') AS gateway, count(*) AS n FROM subscribers
        WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city IS NOT NULL GROUP BY city
        UNION ALL
        SELECT 'Other BNG', (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor')) - (SELECT count(*) FROM subscribers
                            WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history) AND CAST(run_date AS DATE) BETWEEN DATE '2026-04-02' AND DATE '2026-07-01' AND score_category = 'Very Poor') AND city IS NOT NULL)
    ) GROUP BY gateway), tot AS (SELECT gateway, sum(n) AS n FROM (
        SELECT coalesce((SELECT g.gateway FROM gateway_rules g WHERE contains(lower(city), lower(g.city_keyword))
                  ORDER BY g.rule_order LIMIT 1), 'Other BNG') AS gateway, count(*) AS n FROM subscribers
        WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history)) AND city IS NOT NULL GROUP BY city
        UNION ALL
        SELECT 'Other BNG', (SELECT count(*) FROM (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history))) - (SELECT count(*) FROM subscribers
                            WHERE customer_id IN (SELECT DISTINCT userid FROM score_history WHERE run_date = (SELECT max(run_date) FROM score_history)) AND city IS NOT NULL)
    ) GROUP BY gateway)
SELECT sel.gateway, CAST(sel.n AS BIGINT) AS selected_cnt, CAST(tot.n AS BIGINT) AS total_cnt,
       round_even(sel.n * 100.0 / tot.n, 1) AS pct
FROM sel LEFT JOIN tot USING (gateway) WHERE sel.n > 0
