-- One row per ticket of the CSV exports: the record that sorts first.
SELECT * FROM {{prepared_rows}}
WHERE source = 'csv'
QUALIFY row_number() OVER (
    PARTITION BY plate_id, street_name, violation_code, issued_at
    ORDER BY summons_text NULLS FIRST, registration_state NULLS FIRST, plate_type NULLS FIRST,
        issue_date NULLS FIRST, vehicle_body_type NULLS FIRST, vehicle_make NULLS FIRST,
        issuing_agency NULLS FIRST, violation_location NULLS FIRST, issuer_code NULLS FIRST,
        violation_time NULLS FIRST, violation_county NULLS FIRST, house_number NULLS FIRST,
        intersecting_street NULLS FIRST, vehicle_color NULLS FIRST, vehicle_year NULLS FIRST,
        violation_description NULLS FIRST
) = 1
