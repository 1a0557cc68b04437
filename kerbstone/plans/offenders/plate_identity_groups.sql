WITH RECURSIVE vehicles AS {{vehicles}}, links AS (
    SELECT registration_state, vehicle_make,
        unnest([plate_a, plate_b]) AS reached, unnest([plate_b, plate_a]) AS neighbour
    FROM {{plate_typo_candidates}}
), reach AS (
    SELECT registration_state, vehicle_make, plate_id, plate_id AS reached FROM vehicles
    UNION
    SELECT registration_state, vehicle_make, plate_id, neighbour
    FROM reach JOIN links USING (registration_state, vehicle_make, reached)
)
SELECT registration_state, vehicle_make, plate_id, min(reached) AS group_plate,
    count(*) AS group_size, sum(ticket_count)::BIGINT AS group_tickets,
    group_tickets >= 5 AND max(ticket_count) < 5 AS hidden_repeat
FROM reach
JOIN vehicles AS members (registration_state, vehicle_make, reached, ticket_count)
    USING (registration_state, vehicle_make, reached)
GROUP BY registration_state, vehicle_make, plate_id
