SELECT summons_number, plate_id, row_number() OVER history AS offence_number,
    datediff('minute', lag(issued_at) OVER history, issued_at) AS gap_minutes,
    CASE WHEN offence_number > 1
        THEN coalesce(street_name = lag(street_name) OVER history, false) END AS same_street
FROM {{surviving_tickets}}
WHERE usable_plate AND issued_at IS NOT NULL
WINDOW history AS (PARTITION BY plate_id ORDER BY issued_at, summons_number)
