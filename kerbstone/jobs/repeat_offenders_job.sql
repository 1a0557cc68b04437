SELECT plate_id, street_name, violation_code, plate_type, vehicle_make, violation_iso_timestamp,
    count(*) OVER (PARTITION BY plate_id) AS violation_count
FROM {{surviving_records}}
WHERE usable_plate
QUALIFY violation_count >= 5
