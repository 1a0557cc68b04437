SELECT violation_count, count(*) AS plates,
    (sum(plates) OVER downwards)::BIGINT AS plates_at_least,
    (sum(plates * violation_count) OVER downwards)::BIGINT AS tickets_at_least,
    tickets_at_least / sum(plates * violation_count) OVER () AS ticket_share
FROM {{offender_counts}}
GROUP BY violation_count
WINDOW downwards AS (ORDER BY violation_count DESC)
