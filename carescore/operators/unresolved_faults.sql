-- Episodes of repeated fault reports, at most 168 hours apart.
WITH reports AS (
    SELECT DISTINCT * FROM (
        SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid, master_fault_type AS fault, entry_time AS reported, 1 AS call
        FROM call_records WHERE userid IS NOT NULL
        UNION ALL
        SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), fault_types, creation_time, 0
        FROM ticket_faults WHERE userid IS NOT NULL)
    WHERE reported IS NOT NULL AND fault IS NOT NULL AND fault <> 'nan'
), marked AS (
    SELECT *, coalesce(reported - lag(reported) OVER (PARTITION BY userid, fault ORDER BY reported, call) > INTERVAL 168 HOUR, true) AS starts FROM reports
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY userid, fault ORDER BY reported, call) AS episode FROM marked
)
SELECT userid, fault, min(reported) AS first_report, max(reported) AS last_report, sum(call)::BIGINT AS calls, sum(1 - call)::BIGINT AS tickets,
       max(reported) >= TIMESTAMP '2026-07-01' - INTERVAL 168 HOUR AS ongoing
FROM numbered GROUP BY userid, fault, episode HAVING count(*) > 1
