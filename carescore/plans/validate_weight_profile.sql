-- Label, default and repeat counts of each expected weight dimension.
WITH dims AS (SELECT * FROM (VALUES ('ticket_type'), ('ticket_fault'), ('ticket_sub_fault'), ('call_group'),
                             ('call_fault'), ('call_sub_type'), ('outage_type'), ('activity_service')) t(dimension)),
per AS (SELECT dimension, label, count(*) AS c FROM score_weights WHERE label IS NOT NULL GROUP BY 1, 2),
lab AS (SELECT dimension, sum(c) AS labels, count(*) FILTER (WHERE c > 1) AS repeated FROM per GROUP BY 1),
dfl AS (SELECT dimension, count(*) AS defaults FROM score_weights WHERE label IS NULL GROUP BY 1)
SELECT d.dimension, CAST(coalesce(labels, 0) AS BIGINT) AS labels, CAST(coalesce(defaults, 0) AS BIGINT) AS defaults,
       CAST(coalesce(repeated, 0) AS BIGINT) AS repeated_labels,
       coalesce(defaults, 0) = 1 AND coalesce(repeated, 0) = 0 AS valid
FROM dims d LEFT JOIN lab USING (dimension) LEFT JOIN dfl USING (dimension)
