-- Newest 20 tickets and calls and 10 outages and activities per customer, missing times first.
WITH r AS (
    SELECT userid, 'ticket' AS source, creation_time AS event_time FROM ticket_faults WHERE userid IS NOT NULL
    UNION ALL SELECT userid, 'call', entry_time FROM call_records WHERE userid IS NOT NULL
    UNION ALL SELECT userid, 'outage', CASE WHEN regexp_full_match(trim(occurrence_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(trim(occurrence_time), 'T', ' ') AS TIMESTAMP) END FROM outage_events WHERE userid IS NOT NULL
    UNION ALL SELECT userid, 'activity', occurrence_time FROM field_activities WHERE userid IS NOT NULL
)
SELECT userid, source, CAST(row_number() OVER (PARTITION BY userid, source ORDER BY event_time DESC NULLS FIRST) AS INTEGER) AS rank,
       event_time
FROM r
QUALIFY rank <= CASE WHEN source IN ('ticket', 'call') THEN 20 ELSE 10 END
