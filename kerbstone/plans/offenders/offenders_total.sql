SELECT plate_id, street_name, violation_code, plate_type, vehicle_make, violation_iso_timestamp
FROM {{surviving_tickets}}
WHERE usable_plate
