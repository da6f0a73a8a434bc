-- The 44-column score row of every customer at 2026-07-01, with exact half-even rounding.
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
),
feat_rows AS (
    SELECT userid, 'ticket' AS src, creation_time AS ts, CAST(us AS HUGEINT) AS us, ticket_type = 'Complaint' AS complaint
    FROM tickets
    UNION ALL SELECT userid, 'call', ts, CAST(minutes * 60000000 AS HUGEINT), false FROM calls
    UNION ALL SELECT userid, 'outage', occurrence_time, CAST(round(hours * 3600000000) AS HUGEINT), false FROM outages
    UNION ALL SELECT userid, 'activity', occurrence_time, CAST(round(hours * 3600000000) AS HUGEINT), false FROM activities
),
feats AS (
    SELECT userid,
           count(*) FILTER (WHERE src = 'ticket') AS total_tickets,
           count(*) FILTER (WHERE src = 'outage') AS total_outages,
           count(*) FILTER (WHERE src = 'activity') AS total_activities,
           count(*) FILTER (WHERE src = 'call') AS total_calls,
           count(*) FILTER (WHERE complaint) AS complaints,
           coalesce(sum(us) FILTER (WHERE src = 'ticket'), 0) AS t_us,
           coalesce(sum(us) FILTER (WHERE src = 'outage'), 0) AS o_us,
           coalesce(sum(us) FILTER (WHERE src = 'activity'), 0) AS a_us,
           coalesce(sum(us) FILTER (WHERE src = 'call'), 0) AS c_us,
           count(*) FILTER (WHERE src = 'ticket' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY) AS total_tickets_last_7d,
           count(*) FILTER (WHERE src = 'outage' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY) AS total_outages_last_7d,
           count(*) FILTER (WHERE src = 'call' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY) AS total_calls_last_7d,
           count(*) FILTER (WHERE src = 'activity' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY) AS total_activities_last_7d,
           coalesce(sum(us) FILTER (WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY), 0) AS us_7,
           count(*) FILTER (WHERE complaint AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY) AS c_7,
           count(*) FILTER (WHERE src = 'ticket' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS total_tickets_last_30d,
           count(*) FILTER (WHERE src = 'outage' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS total_outages_last_30d,
           count(*) FILTER (WHERE src = 'call' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS total_calls_last_30d,
           count(*) FILTER (WHERE src = 'activity' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS total_activities_last_30d,
           coalesce(sum(us) FILTER (WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY), 0) AS us_30,
           count(*) FILTER (WHERE complaint AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY) AS c_30,
           count(*) FILTER (WHERE src = 'ticket' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS total_tickets_last_90d,
           count(*) FILTER (WHERE src = 'outage' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS total_outages_last_90d,
           count(*) FILTER (WHERE src = 'call' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS total_calls_last_90d,
           count(*) FILTER (WHERE src = 'activity' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS total_activities_last_90d,
           coalesce(sum(us) FILTER (WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY), 0) AS us_90,
           count(*) FILTER (WHERE complaint AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY) AS c_90,
           count(*) FILTER (WHERE src = 'ticket' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY) AS total_tickets_last_180d,
           count(*) FILTER (WHERE src = 'outage' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY) AS total_outages_last_180d,
           count(*) FILTER (WHERE src = 'call' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY) AS total_calls_last_180d,
           count(*) FILTER (WHERE src = 'activity' AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY) AS total_activities_last_180d,
           coalesce(sum(us) FILTER (WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY), 0) AS us_180,
           count(*) FILTER (WHERE complaint AND ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 180 DAY) AS c_180
    FROM feat_rows GROUP BY userid
),
pb AS (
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
),
per AS (
    SELECT userid,
           coalesce(sum(pts) FILTER (WHERE source = 'ticket'), 0) AS tp,
           coalesce(sum(pts) FILTER (WHERE source = 'call'), 0) AS cp,
           coalesce(sum(pts) FILTER (WHERE source = 'outage'), 0) AS op,
           coalesce(sum(pts) FILTER (WHERE source = 'activity'), 0) AS ap,
           sum(rec_fixed) AS rf, sum(rec_min) AS rm,
           count(*) FILTER (WHERE source <> 'activity') AS n
    FROM rows GROUP BY userid
),
scored AS (
    SELECT *,
           CASE WHEN n > 100 THEN 5.0 WHEN n > 50 THEN 4.0 WHEN n > 20 THEN 2.5 WHEN n > 10 THEN 1.8
                WHEN n > 5 THEN 1.4 ELSE 1.0 END AS mult
    FROM per
),
x AS (
    SELECT *, least(greatest(60000 + mult * (60 * (tp + cp + op + ap + rf) - rm), 0), 60000) AS x60 FROM scored
)
SELECT userid,
       CAST(tp AS DOUBLE) AS ticket_points, CAST(cp AS DOUBLE) AS call_points,
       CAST(op AS DOUBLE) AS outage_points, CAST(ap AS DOUBLE) AS activity_points,
       CAST(rf AS DOUBLE) - CAST(rm AS DOUBLE) / 60.0 AS recency_points,
       n AS total_interactions, CAST(mult AS DOUBLE) AS multiplier,
       round_even(CAST(x60 AS DOUBLE) / 60.0, 5) AS predicted_score,
       CASE WHEN x60 >= 54000 THEN 'Excellent' WHEN x60 >= 48000 THEN 'High' WHEN x60 >= 36000 THEN 'Medium'
            WHEN x60 >= 18000 THEN 'Low' ELSE 'Very Poor' END AS score_category
FROM x
)
SELECT f.userid, total_tickets, total_outages, total_activities, total_calls,
       total_tickets + total_outages + total_calls AS total_interactions,
       (sign(CAST(t_us + o_us + c_us AS HUGEINT)) * CAST((abs(CAST(t_us + o_us + c_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(t_us + o_us + c_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(t_us + o_us + c_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(t_us + o_us + c_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS distress_duration,
       CASE WHEN total_tickets = 0 THEN 0.0 ELSE (sign(CAST(complaints * 1000000 AS HUGEINT)) * CAST((abs(CAST(complaints * 1000000 AS HUGEINT)) // CAST(total_tickets AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(complaints * 1000000 AS HUGEINT)) % CAST(total_tickets AS HUGEINT)) > CAST(total_tickets AS HUGEINT) OR (2 * (abs(CAST(complaints * 1000000 AS HUGEINT)) % CAST(total_tickets AS HUGEINT)) = CAST(total_tickets AS HUGEINT) AND (abs(CAST(complaints * 1000000 AS HUGEINT)) // CAST(total_tickets AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS complaint_ratio,
       CASE WHEN complaints > 0 THEN 1 ELSE 0 END AS customer_problem_indicator,
       CASE WHEN total_tickets = 0 THEN 0.0 ELSE (sign(CAST(t_us * 1000000 AS HUGEINT)) * CAST((abs(CAST(t_us * 1000000 AS HUGEINT)) // CAST(total_tickets * 3600000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(t_us * 1000000 AS HUGEINT)) % CAST(total_tickets * 3600000000 AS HUGEINT)) > CAST(total_tickets * 3600000000 AS HUGEINT) OR (2 * (abs(CAST(t_us * 1000000 AS HUGEINT)) % CAST(total_tickets * 3600000000 AS HUGEINT)) = CAST(total_tickets * 3600000000 AS HUGEINT) AND (abs(CAST(t_us * 1000000 AS HUGEINT)) // CAST(total_tickets * 3600000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS customer_ticket_duration,
       total_outages AS outage_events,
       (sign(CAST(o_us AS HUGEINT)) * CAST((abs(CAST(o_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(o_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(o_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(o_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS outage_duration,
       total_activities AS activity_count,
       (sign(CAST(a_us AS HUGEINT)) * CAST((abs(CAST(a_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(a_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(a_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(a_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS activity_completion,
       CASE WHEN total_activities = 0 THEN 0.0 ELSE (sign(CAST(a_us * 100 AS HUGEINT)) * CAST((abs(CAST(a_us * 100 AS HUGEINT)) // CAST(total_activities * 3600000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(a_us * 100 AS HUGEINT)) % CAST(total_activities * 3600000000 AS HUGEINT)) > CAST(total_activities * 3600000000 AS HUGEINT) OR (2 * (abs(CAST(a_us * 100 AS HUGEINT)) % CAST(total_activities * 3600000000 AS HUGEINT)) = CAST(total_activities * 3600000000 AS HUGEINT) AND (abs(CAST(a_us * 100 AS HUGEINT)) // CAST(total_activities * 3600000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) END AS activity_average,
       (sign(CAST(c_us AS HUGEINT)) * CAST((abs(CAST(c_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(c_us AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(c_us AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS total_call_duration,
       CASE WHEN total_calls = 0 THEN 0.0 ELSE (sign(CAST(c_us * 100 AS HUGEINT)) * CAST((abs(CAST(c_us * 100 AS HUGEINT)) // CAST(total_calls * 3600000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_us * 100 AS HUGEINT)) % CAST(total_calls * 3600000000 AS HUGEINT)) > CAST(total_calls * 3600000000 AS HUGEINT) OR (2 * (abs(CAST(c_us * 100 AS HUGEINT)) % CAST(total_calls * 3600000000 AS HUGEINT)) = CAST(total_calls * 3600000000 AS HUGEINT) AND (abs(CAST(c_us * 100 AS HUGEINT)) // CAST(total_calls * 3600000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) END AS avg_call_duration,
       total_tickets_last_7d, total_outages_last_7d, total_calls_last_7d, total_activities_last_7d,
       (sign(CAST(us_7 AS HUGEINT)) * CAST((abs(CAST(us_7 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(us_7 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(us_7 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(us_7 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS distress_duration_last_7d,
       CASE WHEN total_tickets_last_7d = 0 THEN 0.0 ELSE (sign(CAST(c_7 * 1000000 AS HUGEINT)) * CAST((abs(CAST(c_7 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_7d AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_7 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_7d AS HUGEINT)) > CAST(total_tickets_last_7d AS HUGEINT) OR (2 * (abs(CAST(c_7 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_7d AS HUGEINT)) = CAST(total_tickets_last_7d AS HUGEINT) AND (abs(CAST(c_7 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_7d AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS complaint_ratio_last_7d,
       total_tickets_last_30d, total_outages_last_30d, total_calls_last_30d, total_activities_last_30d,
       (sign(CAST(us_30 AS HUGEINT)) * CAST((abs(CAST(us_30 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(us_30 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(us_30 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(us_30 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS distress_duration_last_30d,
       CASE WHEN total_tickets_last_30d = 0 THEN 0.0 ELSE (sign(CAST(c_30 * 1000000 AS HUGEINT)) * CAST((abs(CAST(c_30 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_30d AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_30 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_30d AS HUGEINT)) > CAST(total_tickets_last_30d AS HUGEINT) OR (2 * (abs(CAST(c_30 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_30d AS HUGEINT)) = CAST(total_tickets_last_30d AS HUGEINT) AND (abs(CAST(c_30 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_30d AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS complaint_ratio_last_30d,
       total_tickets_last_90d, total_outages_last_90d, total_calls_last_90d, total_activities_last_90d,
       (sign(CAST(us_90 AS HUGEINT)) * CAST((abs(CAST(us_90 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(us_90 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(us_90 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(us_90 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS distress_duration_last_90d,
       CASE WHEN total_tickets_last_90d = 0 THEN 0.0 ELSE (sign(CAST(c_90 * 1000000 AS HUGEINT)) * CAST((abs(CAST(c_90 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_90d AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_90 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_90d AS HUGEINT)) > CAST(total_tickets_last_90d AS HUGEINT) OR (2 * (abs(CAST(c_90 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_90d AS HUGEINT)) = CAST(total_tickets_last_90d AS HUGEINT) AND (abs(CAST(c_90 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_90d AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS complaint_ratio_last_90d,
       total_tickets_last_180d, total_outages_last_180d, total_calls_last_180d, total_activities_last_180d,
       (sign(CAST(us_180 AS HUGEINT)) * CAST((abs(CAST(us_180 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(us_180 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) > CAST(36000000 AS HUGEINT) OR (2 * (abs(CAST(us_180 AS HUGEINT)) % CAST(36000000 AS HUGEINT)) = CAST(36000000 AS HUGEINT) AND (abs(CAST(us_180 AS HUGEINT)) // CAST(36000000 AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100.0) AS distress_duration_last_180d,
       CASE WHEN total_tickets_last_180d = 0 THEN 0.0 ELSE (sign(CAST(c_180 * 1000000 AS HUGEINT)) * CAST((abs(CAST(c_180 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_180d AS HUGEINT)) + (CASE WHEN 2 * (abs(CAST(c_180 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_180d AS HUGEINT)) > CAST(total_tickets_last_180d AS HUGEINT) OR (2 * (abs(CAST(c_180 * 1000000 AS HUGEINT)) % CAST(total_tickets_last_180d AS HUGEINT)) = CAST(total_tickets_last_180d AS HUGEINT) AND (abs(CAST(c_180 * 1000000 AS HUGEINT)) // CAST(total_tickets_last_180d AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 1000000.0) END AS complaint_ratio_last_180d,
       pb.predicted_score, pb.score_category, TIMESTAMP '2026-07-01 00:00:00' AS run_date
FROM feats f JOIN pb ON pb.userid = f.userid
