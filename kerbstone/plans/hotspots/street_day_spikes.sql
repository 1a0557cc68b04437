SELECT street_name, issue_day, count(*) AS ticket_count,
    coalesce(sum(ticket_count) OVER (
        PARTITION BY street_name ORDER BY issue_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_tickets
FROM {{surviving_tickets}}
WHERE street_name IS NOT NULL AND issue_day IS NOT NULL
GROUP BY street_name, issue_day
QUALIFY ticket_count >= 20 AND 28 * ticket_count > 5 * prior_tickets
