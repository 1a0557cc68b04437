SELECT scope, count(source) AS rows_in,
    count(DISTINCT (plate_id, street_name, violation_code, issued_at)) FILTER (source IS NOT NULL)
        AS rows_out,
    rows_in - rows_out AS rows_dropped
FROM (VALUES ('all_rows'), ('usable_plates')) AS scopes (scope)
LEFT JOIN {{ticket_rows}} ON scope = 'all_rows' OR usable_plate
GROUP BY scope
