-- Raw rows of each interaction source as stored.
SELECT 'calls' AS source, count(*) AS raw_rows FROM call_records
UNION ALL SELECT 'tickets', count(*) FROM ticket_records
UNION ALL SELECT 'outages', count(*) FROM outage_events
UNION ALL SELECT 'activities', count(*) FROM field_activities
