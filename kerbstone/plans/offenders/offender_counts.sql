SELECT plate_id, count(*) AS violation_count FROM {{offenders_total}} GROUP BY ALL
