-- Labels without a weight of their own, their reach, and the known label that looks the same.
WITH calls AS (
{calls}
), tickets AS (
{tickets}
), outages AS (
{outages}
), activities AS (
{activities}
), labels AS (
    SELECT userid, 'call_group' AS dimension, call_group AS label FROM calls
    UNION ALL SELECT userid, 'call_fault', master_fault_type FROM calls
    UNION ALL SELECT userid, 'call_sub_type', sub_fault_type FROM calls
    UNION ALL SELECT userid, 'ticket_type', ticket_type FROM tickets
    UNION ALL SELECT userid, 'ticket_fault', fault_type FROM tickets
    UNION ALL SELECT userid, 'ticket_sub_fault', sub_fault_type FROM tickets
    UNION ALL SELECT userid, 'outage_type', event_type FROM outages
    UNION ALL SELECT userid, 'activity_service', service FROM activities
), missing AS (
    SELECT dimension, label, count(*) AS n, count(DISTINCT userid) AS customers FROM labels l
    WHERE NOT EXISTS (SELECT 1 FROM score_weights w WHERE w.dimension = l.dimension AND w.label = l.label) GROUP BY 1, 2
), lookalikes AS (
    SELECT m.dimension, m.label, min(w.label) AS similar_label FROM missing m JOIN score_weights w
      ON w.dimension = m.dimension AND regexp_replace(lower(w.label), '\s', '', 'g') = regexp_replace(lower(m.label), '\s', '', 'g') GROUP BY 1, 2
)
SELECT m.dimension, m.label, m.n, m.customers, d.weight AS default_weight, s.similar_label, w.weight AS similar_weight
FROM missing m LEFT JOIN score_weights d ON d.dimension = m.dimension AND d.label IS NULL
LEFT JOIN lookalikes s ON s.dimension = m.dimension AND s.label = m.label
LEFT JOIN score_weights w ON w.dimension = m.dimension AND w.label = s.similar_label
