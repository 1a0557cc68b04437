SELECT street_name, count(*) FILTER (in_year) AS count_before, count(*) AS count_after
FROM (
    SELECT plate_id, street_name, violation_code, issued_at, bool_or(source = 'tickets') AS in_year
    FROM {{prepared_rows}}
    WHERE source IN ('tickets', 'feed')
    GROUP BY ALL
)
GROUP BY ALL
