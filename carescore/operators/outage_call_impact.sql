-- Calls by the customers of each outage in the next 24 hours and in the 28 days before.
WITH calls AS (
{calls}
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(occurrence_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM outage_events WHERE userid IS NOT NULL
), hit AS (
    SELECT date_trunc('second', ts) AS started, coalesce(regexp_replace(replace(event_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS event_type, location, description,
           regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
           max(CASE WHEN duration IS NULL OR lower(CAST(duration AS VARCHAR)) = 'nan' THEN 0.0 ELSE duration END) AS hours
    FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT h.userid, h.started, count(*) FILTER (entry_time >= started) AS after, count(*) FILTER (entry_time < started) AS before
    FROM (SELECT DISTINCT userid, started FROM hit) h JOIN calls c
      ON c.userid = h.userid AND entry_time >= started - INTERVAL 28 DAY AND entry_time < started + INTERVAL 24 HOUR GROUP BY ALL
)
SELECT started, event_type, location, description, max(hours) AS hours, count(*) AS customers, count(*) FILTER (after > 0) AS callers,
       coalesce(sum(after), 0)::BIGINT AS calls, coalesce(sum(before), 0) / 28 AS usual_calls, coalesce(sum(after), 0) - coalesce(sum(before), 0) / 28 AS extra_calls
FROM hit LEFT JOIN counted USING (userid, started) GROUP BY 1, 2, 3, 4
