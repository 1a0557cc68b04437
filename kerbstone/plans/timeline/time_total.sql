SELECT DISTINCT plate_id, street_name, violation_code, violation_iso_timestamp FROM {{ticket_rows}}
