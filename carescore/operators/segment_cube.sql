-- Customers and mean score per combination of category, city, service and plan, each customer once.
WITH services AS (
{services}
), people AS (
    SELECT h.userid, h.predicted_score AS score, h.score_category, coalesce(s.city, 'Unknown') AS city,
           coalesce(v.primary_service, 'Unknown') AS service, coalesce(p.planname, 'Unknown') AS plan
    FROM score_history h LEFT JOIN subscribers s ON s.customer_id = h.userid LEFT JOIN services v ON v.userid = h.userid
    LEFT JOIN (SELECT DISTINCT userid, planname FROM subscriber_plans WHERE planname IS NOT NULL) p ON p.userid = h.userid
    WHERE h.run_date = (SELECT max(run_date) FROM score_history)
), once AS (
    SELECT DISTINCT userid, score, score_category, city, service, plan FROM (
        SELECT * FROM people UNION ALL SELECT * REPLACE (NULL AS plan) FROM people)
)
SELECT c, t, s, plan, count(*) AS customers, avg(score) AS avg_score
FROM (SELECT score, plan, unnest([score_category, NULL]) AS c, city, service FROM once)
CROSS JOIN LATERAL (SELECT unnest([city, NULL]) AS t) CROSS JOIN LATERAL (SELECT unnest([service, NULL]) AS s)
GROUP BY ALL
