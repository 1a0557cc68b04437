SELECT strftime(first_day, '%Y-%m') AS cohort_month,
    datediff('month', first_day, issue_day)::INT AS months_later,
    count(DISTINCT plate_id) AS active_plates,
    first(active_plates) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_plates,
    active_plates / cohort_plates AS active_share
FROM (
    SELECT plate_id, issue_day, min(issue_day) OVER (PARTITION BY plate_id) AS first_day
    FROM {{surviving_tickets}}
    WHERE usable_plate AND issue_day IS NOT NULL
)
GROUP BY cohort_month, months_later
