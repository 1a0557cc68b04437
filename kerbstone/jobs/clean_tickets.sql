SELECT summons_number, plate_id, street_name, violation_code, violation_iso_timestamp, issue_day,
    hour_24, county_normalized, issuing_agency, plate_type, vehicle_make, source_rows
FROM {{surviving_tickets}}
