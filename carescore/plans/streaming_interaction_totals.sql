-- Per-customer totals of clean calls, outages and activities and their hours.
WITH c AS (SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       entry_time,
       CASE WHEN regexp_full_match(regexp_replace(replace(call_duration, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(replace(call_duration, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) / 60.0 ELSE 0.0 END AS hours,
       coalesce(regexp_replace(replace(call_detail_log_group, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS call_group,
       coalesce(regexp_replace(replace(master_fault_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS master_fault_type,
       coalesce(regexp_replace(replace(sub_fault_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS sub_fault_type
FROM call_records
WHERE userid IS NOT NULL AND entry_time IS NOT NULL), o AS (WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(occurrence_time),
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM outage_events
)
SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       ts AS occurrence_time,
       CASE WHEN duration IS NULL OR lower(CAST(duration AS VARCHAR)) = 'nan' THEN 0.0 ELSE duration END AS hours,
       coalesce(regexp_replace(replace(event_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS event_type
FROM parsed
WHERE userid IS NOT NULL AND ts IS NOT NULL), a AS (SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       occurrence_time,
       CASE WHEN customer_downtime_hours IS NULL OR lower(CAST(customer_downtime_hours AS VARCHAR)) = 'nan' THEN 0.0
            ELSE customer_downtime_hours END AS hours,
       coalesce(regexp_replace(replace(services, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS service,
       regexp_replace(replace(status, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS status
FROM field_activities
WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NOT NULL AND occurrence_time IS NOT NULL),
u AS (SELECT userid, 1 AS calls, 0 AS outages, 0 AS activities, hours AS ch, 0.0 AS oh, 0.0 AS ah FROM c
      UNION ALL SELECT userid, 0, 1, 0, 0.0, hours, 0.0 FROM o
      UNION ALL SELECT userid, 0, 0, 1, 0.0, 0.0, hours FROM a)
SELECT userid, CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(outages) AS BIGINT) AS outages,
       CAST(sum(activities) AS BIGINT) AS activities, sum(ch) AS call_hours, sum(oh) AS outage_hours,
       sum(ah) AS activity_hours
FROM u GROUP BY userid
