SELECT street_name,
    strftime(issued_at - to_minutes(minute(issued_at) % 15 + back), '%Y-%m-%dT%H:%M:%SZ')
        AS period_start,
    count(DISTINCT (plate_id, violation_code, issued_at)) AS ticket_count
FROM {{feed_rows}}, range(0, 60, 15) AS quarters (back)
WHERE street_name IS NOT NULL AND clock_readable AND issued_at IS NOT NULL
GROUP BY ALL
HAVING ticket_count >= 10
