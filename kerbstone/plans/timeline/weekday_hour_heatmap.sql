SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour_of_day,
    count(issued_at) AS ticket_count,
    ticket_count / nullif(sum(ticket_count) OVER (PARTITION BY weekday), 0) AS weekday_share
FROM range(168) AS week (slot)
LEFT JOIN {{surviving_tickets}} ON slot = (isodow(issued_at) - 1) * 24 + hour(issued_at)
GROUP BY slot
