-- Every distinct ticket, with whether it exists before and after the corrections.
SELECT plate_id, street_name, violation_code, issued_at,
    bool_or(source = 'tickets') AS was, bool_or(source = 'corrected') AS stays
FROM {{prepared_rows}}
WHERE source IN ('tickets', 'corrected')
GROUP BY ALL
