-- Tickets opened, closed and still open per fault and day, each day counted from the tickets themselves.
WITH recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY close_time DESC NULLS LAST, userid NULLS FIRST, tickettype NULLS FIRST, faulttype NULLS FIRST,
                 subfaulttype NULLS FIRST, tt_creation_time NULLS FIRST) AS version
    FROM ticket_records WHERE tt_creation_time >= TIMESTAMP '2026-07-01' - INTERVAL 1 YEAR
), kept AS (
    SELECT coalesce(regexp_replace(replace(faulttype, '"', ''), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'None') AS fault_type,
           tt_creation_time AS opened, CASE WHEN close_time IS NOT NULL THEN greatest(close_time, tt_creation_time) END AS closed
    FROM recent WHERE version = 1 AND userid IS NOT NULL
), days AS (
    SELECT fault_type, unnest(generate_series(min(opened)::DATE, DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day FROM kept GROUP BY 1
)
SELECT fault_type, day, count(*) FILTER (opened::DATE = day) AS opened, count(*) FILTER (closed::DATE = day) AS closed,
       count(*) FILTER (closed IS NULL OR closed::DATE > day) AS still_open,
       sum(epoch_us((day + 1)::TIMESTAMP) - epoch_us(opened)) FILTER (closed IS NULL OR closed::DATE > day)
           / count(*) FILTER (closed IS NULL OR closed::DATE > day) / 3600000000.0 AS mean_age_hours
FROM days JOIN kept USING (fault_type) WHERE opened::DATE <= day GROUP BY 1, 2
