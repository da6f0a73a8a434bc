-- Raw rows read, kept and dropped per cleaning reason, for each source, at 2026-07-01.
WITH t AS (
    SELECT *, tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AS in_time,
           row_number() OVER (PARTITION BY id ORDER BY (tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR) DESC,
                              close_time DESC NULLS LAST, userid NULLS FIRST, tickettype NULLS FIRST, faulttype NULLS FIRST,
                              subfaulttype NULLS FIRST, tt_creation_time NULLS FIRST) AS version
    FROM ticket_records
),
counts AS (
    SELECT 'calls' AS source, 'read' AS reason, count(*) AS rows FROM call_records
    UNION ALL SELECT 'calls', 'kept', count(*) FROM call_records WHERE userid IS NOT NULL AND entry_time IS NOT NULL
    UNION ALL SELECT 'calls', 'missing_userid', count(*) FROM call_records WHERE userid IS NULL
    UNION ALL SELECT 'calls', 'bad_time', count(*) FROM call_records WHERE userid IS NOT NULL AND entry_time IS NULL
    UNION ALL SELECT 'tickets', 'read', count(*) FROM t
    UNION ALL SELECT 'tickets', 'kept', count(*) FROM t WHERE in_time AND version = 1 AND userid IS NOT NULL
    UNION ALL SELECT 'tickets', 'bad_time', count(*) FROM t WHERE tt_creation_time IS NULL
    UNION ALL SELECT 'tickets', 'too_old', count(*) FROM t WHERE tt_creation_time IS NOT NULL AND NOT in_time
    UNION ALL SELECT 'tickets', 'duplicate_ticket', count(*) FROM t WHERE in_time AND version > 1
    UNION ALL SELECT 'tickets', 'missing_userid', count(*) FROM t WHERE in_time AND version = 1 AND userid IS NULL
    UNION ALL SELECT 'outages', 'read', count(*) FROM outage_events
    UNION ALL SELECT 'outages', 'kept', count(*) FROM outage_events WHERE userid IS NOT NULL AND coalesce(regexp_full_match(trim(occurrence_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
    UNION ALL SELECT 'outages', 'missing_userid', count(*) FROM outage_events WHERE userid IS NULL
    UNION ALL SELECT 'outages', 'bad_time', count(*) FROM outage_events WHERE userid IS NOT NULL AND NOT coalesce(regexp_full_match(trim(occurrence_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
    UNION ALL SELECT 'activities', 'read', count(*) FROM field_activities
    UNION ALL SELECT 'activities', 'kept', count(*) FROM field_activities
        WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NOT NULL AND occurrence_time IS NOT NULL
    UNION ALL SELECT 'activities', 'status_rejected', count(*) FROM field_activities
        WHERE status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'SUBMITTED')
    UNION ALL SELECT 'activities', 'missing_userid', count(*) FROM field_activities
        WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NULL
    UNION ALL SELECT 'activities', 'bad_time', count(*) FROM field_activities
        WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NOT NULL AND occurrence_time IS NULL
)
SELECT * FROM counts
