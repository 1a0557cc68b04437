WITH daily AS (
    SELECT issue_day, count(*) AS n FROM {{surviving_tickets}} GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(issue_day), max(issue_day), INTERVAL 1 DAY))::DATE AS issue_day
    FROM daily
)
SELECT issue_day, coalesce(n, 0) AS ticket_count,
    sum(ticket_count) OVER (ORDER BY issue_day ROWS 6 PRECEDING) / 7 AS avg_7_days,
    (sum(ticket_count) OVER (ORDER BY issue_day))::BIGINT AS running_total
FROM calendar LEFT JOIN daily USING (issue_day)
