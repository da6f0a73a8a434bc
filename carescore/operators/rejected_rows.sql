-- Every raw row that scoring drops at 2026-07-01, with its source, reason and stored id and time.
SELECT 'calls' AS source, CASE WHEN userid IS NULL THEN 'missing_userid' ELSE 'bad_time' END AS reason,
       CAST(NULL AS BIGINT) AS ticket_id, userid AS raw_userid, strftime(entry_time, '%Y-%m-%d %H:%M:%S') AS raw_time
FROM call_records WHERE userid IS NULL OR entry_time IS NULL
UNION ALL
SELECT 'tickets', CASE WHEN tt_creation_time IS NULL THEN 'bad_time' WHEN NOT in_time THEN 'too_old'
                       WHEN version > 1 THEN 'duplicate_ticket' ELSE 'missing_userid' END,
       id, userid, strftime(tt_creation_time, '%Y-%m-%d %H:%M:%S')
FROM (SELECT *, tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR AS in_time,
           row_number() OVER (PARTITION BY id ORDER BY (tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR) DESC,
                              close_time DESC NULLS LAST, userid NULLS FIRST, tickettype NULLS FIRST, faulttype NULLS FIRST,
                              subfaulttype NULLS FIRST, tt_creation_time NULLS FIRST) AS version
    FROM ticket_records) WHERE NOT in_time OR version > 1 OR userid IS NULL
UNION ALL
SELECT 'outages', CASE WHEN userid IS NULL THEN 'missing_userid' ELSE 'bad_time' END, NULL, userid, occurrence_time
FROM outage_events WHERE userid IS NULL OR NOT coalesce(regexp_full_match(trim(occurrence_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') AND TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'activities', CASE WHEN status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'SUBMITTED') THEN 'status_rejected'
                          WHEN userid IS NULL THEN 'missing_userid' ELSE 'bad_time' END,
       NULL, userid, strftime(occurrence_time, '%Y-%m-%d %H:%M:%S')
FROM field_activities
WHERE status IS NULL OR status NOT IN ('COMPLETED', 'PENDING', 'SUBMITTED') OR userid IS NULL OR occurrence_time IS NULL
