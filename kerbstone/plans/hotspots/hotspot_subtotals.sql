SELECT county_normalized, coalesce(strftime(issue_day, '%Y-%m'), 'unknown') AS issue_month, hour_24,
    count(*) AS ticket_count, count(DISTINCT plate_id) FILTER (usable_plate) AS plates
FROM {{surviving_tickets}}
GROUP BY CUBE (county_normalized, issue_month, hour_24)
HAVING ticket_count > 0
