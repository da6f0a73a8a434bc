-- Gateway of every directory customer by the first matching city keyword rule.
SELECT s.customer_id, s.city,
       coalesce((SELECT g.gateway FROM gateway_rules g
                 WHERE contains(lower(s.city), lower(g.city_keyword)) ORDER BY g.rule_order LIMIT 1), 'Other BNG') AS gateway
FROM subscribers s
