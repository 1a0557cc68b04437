WITH monthly AS (
    SELECT violation_code, date_trunc('month', issue_day) AS month, count(*) AS n
    FROM {{surviving_tickets}}
    WHERE issue_day IS NOT NULL
    GROUP BY ALL
)
SELECT this.violation_code, strftime(this.month, '%Y-%m') AS issue_month, this.n AS ticket_count,
    this.n / sum(this.n) OVER (PARTITION BY this.month) AS month_share,
    coalesce(earlier.n, 0) AS previous_count, (this.n - earlier.n) / earlier.n AS growth
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.violation_code IS NOT DISTINCT FROM this.violation_code
    AND earlier.month + INTERVAL 1 MONTH = this.month
