SELECT *, count(*) OVER (PARTITION BY plate_id) AS violation_count
FROM {{offenders_total}}
QUALIFY violation_count >= 5
