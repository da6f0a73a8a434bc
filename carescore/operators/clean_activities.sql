-- Clean activities: stored status exactly COMPLETED, PENDING or SUBMITTED.
SELECT regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       occurrence_time,
       CASE WHEN customer_downtime_hours IS NULL OR lower(CAST(customer_downtime_hours AS VARCHAR)) = 'nan' THEN 0.0
            ELSE customer_downtime_hours END AS hours,
       coalesce(regexp_replace(replace(services, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS service,
       regexp_replace(replace(status, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS status
FROM field_activities
WHERE status IN ('COMPLETED', 'PENDING', 'SUBMITTED') AND userid IS NOT NULL AND occurrence_time IS NOT NULL
