-- Scoring tickets: last calendar year, latest version per id, cleaned, open hours.
WITH recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY close_time DESC NULLS LAST, userid NULLS FIRST, tickettype NULLS FIRST, faulttype NULLS FIRST,
                 subfaulttype NULLS FIRST, tt_creation_time NULLS FIRST) AS version
    FROM ticket_records
    WHERE tt_creation_time IS NOT NULL AND tt_creation_time >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR
)
SELECT id,
       regexp_replace(replace(userid, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS userid,
       coalesce(regexp_replace(replace(tickettype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS ticket_type,
       coalesce(regexp_replace(replace(faulttype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS fault_type,
       coalesce(regexp_replace(replace(subfaulttype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS sub_fault_type,
       tt_creation_time AS creation_time,
       (epoch_us(coalesce(close_time, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(tt_creation_time)) / 3600000000.0 AS duration_hours
FROM recent
WHERE version = 1 AND userid IS NOT NULL
