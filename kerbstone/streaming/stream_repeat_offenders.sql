SELECT plate_id, count(*) AS violation_count, list(arrival ORDER BY arrival)[5] AS reached_at
FROM (
    SELECT plate_id, street_name, violation_code, issued_at, min(received_at) AS arrival
    FROM {{feed_rows}}
    WHERE usable_plate
    GROUP BY ALL
)
GROUP BY plate_id
HAVING violation_count >= 5
