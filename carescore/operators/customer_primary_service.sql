-- Primary service of every customer with valid faults.
SELECT userid, service AS primary_service, sum(n) OVER (PARTITION BY userid) AS fault_rows
FROM (SELECT userid, CASE WHEN f IS NULL OR f = '' OR lower(f) = 'nan' THEN 'Unknown'
     WHEN regexp_matches(upper(f), 'POWER|OPTICAL|LINK|OLT|SWITCH|OUTAGE|FIBER|CUT|SPLICE|DOWN|NODE|GPON') THEN 'Network Issue'
     WHEN regexp_matches(upper(f), 'VOICE|VOIP|CALL|PHONE|RING|DIAL') THEN 'VOIP'
     WHEN regexp_matches(upper(f), 'VIDEO|TV|CHANNEL|CABLE|STB|BOX|JOYBOX|BROADCAST') THEN 'Video'
     WHEN regexp_matches(upper(f), 'VAS|CLOUD|VPN|HOSTEX|CAMERA|NWATCH|DOMAIN|EMAIL') THEN 'VAS'
     ELSE 'Internet' END AS service, count(*) AS n FROM (SELECT userid, master_fault_type AS f FROM call_records UNION ALL SELECT userid, fault_types FROM ticket_faults)
      WHERE userid IS NOT NULL AND f IS NOT NULL AND f <> 'nan' GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY n DESC, service) = 1
