WITH marked AS (
    SELECT *, issued_at > lag(issued_at) OVER (
        PARTITION BY plate_id, street_name, violation_code ORDER BY issued_at
    ) + INTERVAL 10 MINUTES AS after_pause
    FROM {{surviving_tickets}}
    WHERE usable_plate AND clock_readable AND issued_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY plate_id, street_name, violation_code ORDER BY issued_at) AS run
    FROM marked
)
SELECT arg_min(summons_number, issued_at) AS first_summons, plate_id, street_name, violation_code,
    min(violation_iso_timestamp) AS first_timestamp, max(violation_iso_timestamp) AS last_timestamp,
    count(*) AS ticket_count
FROM numbered
GROUP BY plate_id, street_name, violation_code, run
HAVING ticket_count > 1
