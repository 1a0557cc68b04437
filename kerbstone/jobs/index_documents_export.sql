SELECT *,
    list_count([plate_id, street_name, violation_code, violation_iso_timestamp])::INT AS member_count
FROM {{time_total}}
