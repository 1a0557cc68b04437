-- The combinations of state, make and plate that are fit for matching.
SELECT registration_state, vehicle_make, plate_id, count(*) AS ticket_count
FROM {{surviving_tickets}}
WHERE usable_plate AND length(plate_id) >= 5
    AND registration_state IS NOT NULL AND vehicle_make IS NOT NULL
GROUP BY ALL
