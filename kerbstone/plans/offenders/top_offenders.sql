SELECT (row_number() OVER (ORDER BY violation_count DESC, plate_id))::INT AS place, *,
    violation_count / sum(violation_count) OVER () AS ticket_share
FROM {{offender_counts}}
QUALIFY place <= 100
