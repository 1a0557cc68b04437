SELECT plate_id, min(issue_day) AS first_day, max(recent) AS peak_load,
    first(issue_day ORDER BY recent DESC, issue_day) AS peak_day
FROM (
    SELECT plate_id, issue_day, count(*) OVER (
        PARTITION BY plate_id ORDER BY issue_day RANGE INTERVAL 29 DAYS PRECEDING) AS recent
    FROM {{surviving_tickets}}
    WHERE usable_plate AND issue_day IS NOT NULL
)
WHERE recent >= 5
GROUP BY plate_id
