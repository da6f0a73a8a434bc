-- Stored call records with entry time in June 2026, the time renamed event_time.
SELECT userid, entry_time AS event_time, call_duration, call_detail_log_group, master_fault_type, sub_fault_type,
       comments, location
FROM call_records
WHERE entry_time BETWEEN TIMESTAMP '2026-06-01 00:00:00' AND TIMESTAMP '2026-06-30 23:59:59'
