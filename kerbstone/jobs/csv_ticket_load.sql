SELECT *
FROM {{csv_headerless_read}} AS records (
    summons_number, plate_id, registration_state, plate_type, issue_date, violation_code,
    vehicle_body_type, vehicle_make, issuing_agency, violation_location, issuer_code,
    violation_time, violation_county, house_number, street_name, intersecting_street,
    vehicle_color, vehicle_year, violation_description)
WHERE summons_number IS DISTINCT FROM 'Summons Number'
