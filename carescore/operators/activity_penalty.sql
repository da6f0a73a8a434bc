-- Per customer with a clean activity row: the summed activity points at 2026-07-01.
WITH calls AS (
    SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid, entry_time AS ts,
           CASE WHEN regexp_full_match(regexp_replace(replace(call_duration, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace(replace(call_duration, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(18,6)) ELSE 0 END AS minutes,
           coalesce(regexp_replace(replace(call_detail_log_group, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS grp, coalesce(regexp_replace(replace(master_fault_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS fault,
           coalesce(regexp_replace(replace(sub_fault_type, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS sub
    FROM call_records WHERE userid IS NOT NULL AND entry_time IS NOT NULL
),
tickets AS (WITH recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY close_time DESC NULLS LAST, userid NULLS FIRST, tickettype NULLS FIRST, faulttype NULLS FIRST,
                 subfaulttype NULLS FIRST, tt_creation_time NULLS FIRST) AS version
    FROM ticket_records
    WHERE tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR
)
SELECT id, epoch_us(coalesce(close_time, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(tt_creation_time) AS us,
       regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       coalesce(regexp_replace(replace(tickettype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS ticket_type,
       coalesce(regexp_replace(replace(faulttype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS fault_type,
       coalesce(regexp_replace(replace(subfaulttype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS sub_fault_type,
       tt_creation_time AS creation_time,
       (epoch_us(coalesce(close_time, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(tt_creation_time)) / 3600000000.0 AS duration_hours
FROM recent
WHERE version = 1 AND userid IS NOT NULL),
outages AS (WITH parsed AS (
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
WHERE userid IS NOT NULL AND ts IS NOT NULL),
activities AS (SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       occurrence_time,
       CASE WHEN customer_downtime_hours IS NULL OR lower(CAST(customer_downtime_hours AS VARCHAR)) = 'nan' THEN 0.0
            ELSE customer_downtime_hours END AS hours,
       coalesce(regexp_replace(replace(services, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS service,
       regexp_replace(replace(status, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS status
FROM field_activities
WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NOT NULL AND occurrence_time IS NOT NULL),
rows AS (
    SELECT userid, 'ticket' AS source,
           CAST(coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_type' AND s.label = ticket_type), (SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_type' AND s.label IS NULL)) + coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_fault' AND s.label = fault_type), (SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_fault' AND s.label IS NULL))
                + coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_sub_fault' AND s.label = sub_fault_type), (SELECT weight FROM score_weights s WHERE s.dimension = 'ticket_sub_fault' AND s.label IS NULL))
                + CASE WHEN us > 168 * 3600000000 THEN -30 WHEN us > 120 * 3600000000 THEN -20
                       WHEN us > 72 * 3600000000 THEN -12 WHEN us > 24 * 3600000000 THEN -6 ELSE 0 END
                AS DECIMAL(38,6)) AS pts,
           CAST(CASE WHEN creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY THEN -15 ELSE 0 END + CASE WHEN creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY THEN -7 ELSE 0 END
                + CASE WHEN creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY THEN -3 ELSE 0 END + CASE WHEN creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY THEN -1 ELSE 0 END
                AS DECIMAL(38,6)) AS rec_fixed,
           CAST(0 AS DECIMAL(38,6)) AS rec_min
    FROM tickets
    UNION ALL
    SELECT userid, 'call',
           CAST(coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'call_group' AND s.label = grp), (SELECT weight FROM score_weights s WHERE s.dimension = 'call_group' AND s.label IS NULL)) + coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'call_fault' AND s.label = fault), (SELECT weight FROM score_weights s WHERE s.dimension = 'call_fault' AND s.label IS NULL)) + coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'call_sub_type' AND s.label = sub), (SELECT weight FROM score_weights s WHERE s.dimension = 'call_sub_type' AND s.label IS NULL))
                + CASE WHEN minutes > 60 THEN -15 WHEN minutes > 30 THEN -8 WHEN minutes > 15 THEN -3 ELSE 0 END
                AS DECIMAL(38,6)),
           CAST(CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY THEN -8 ELSE 0 END + CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY THEN -4 ELSE 0 END
                + CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY THEN -2 ELSE 0 END + CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY THEN -1 ELSE 0 END
                AS DECIMAL(38,6)),
           CAST(CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY THEN minutes * 5 ELSE 0 END + CASE WHEN ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY THEN minutes * 2 ELSE 0 END
                AS DECIMAL(38,6))
    FROM calls
    UNION ALL
    SELECT userid, 'outage',
           CAST(-16 * coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'outage_type' AND s.label = event_type), (SELECT weight FROM score_weights s WHERE s.dimension = 'outage_type' AND s.label IS NULL)) * CASE WHEN hours > 24 THEN 36 WHEN hours > 21 THEN 32 WHEN hours > 18 THEN 28 WHEN hours > 16 THEN 24 WHEN hours > 12 THEN 20 WHEN hours > 10 THEN 16 WHEN hours > 7 THEN 12 WHEN hours > 4 THEN 8 WHEN hours > 0 THEN 4 ELSE 1 END * CASE WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 7 THEN 1.0 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 30 THEN 0.9 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 90 THEN 0.8 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 180 THEN 0.7 ELSE 0.5 END AS DECIMAL(38,6)),
           0, 0
    FROM outages
    UNION ALL
    SELECT userid, 'activity',
           CAST(CASE WHEN upper(status) IN ('SUBMITTED', 'PENDING') THEN -1
                     ELSE -abs(4 * coalesce((SELECT weight FROM score_weights s WHERE s.dimension = 'activity_service' AND s.label = service), (SELECT weight FROM score_weights s WHERE s.dimension = 'activity_service' AND s.label IS NULL)) * CASE WHEN hours > 24 THEN 36 WHEN hours > 21 THEN 32 WHEN hours > 18 THEN 28 WHEN hours > 16 THEN 24 WHEN hours > 12 THEN 20 WHEN hours > 10 THEN 16 WHEN hours > 7 THEN 12 WHEN hours > 4 THEN 8 WHEN hours > 0 THEN 4 ELSE 1 END * CASE WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 7 THEN 1.0 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 30 THEN 0.9 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 90 THEN 0.8 WHEN floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(occurrence_time)) / 86400000000.0) <= 180 THEN 0.7 ELSE 0.5 END) END
                AS DECIMAL(38,6)),
           0, 0
    FROM activities
)
SELECT userid, CAST(sum(pts) AS DOUBLE) AS activity_points FROM rows WHERE source = 'activity' GROUP BY userid
