SELECT street_name, (sum(n) // 3)::BIGINT AS ticket_count,
    first(start ORDER BY n DESC, start)::INT AS peak_start, max(n) AS peak_tickets,
    peak_tickets / ticket_count AS peak_share
FROM (
    SELECT street_name, (hour_24 + 24 - back) % 24 AS start, count(*) AS n
    FROM {{surviving_tickets}}, range(3) AS span (back)
    WHERE street_name IS NOT NULL AND hour_24 >= 0
    GROUP BY ALL
)
GROUP BY street_name
