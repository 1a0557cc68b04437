SELECT from_street, to_street, count(*) AS moves
FROM (
    SELECT street_name AS to_street, lag(street_name) OVER (
        PARTITION BY plate_id ORDER BY issued_at, summons_number) AS from_street
    FROM {{surviving_tickets}}
    WHERE usable_plate AND street_name IS NOT NULL AND issued_at IS NOT NULL
)
WHERE from_street <> to_street
GROUP BY ALL
