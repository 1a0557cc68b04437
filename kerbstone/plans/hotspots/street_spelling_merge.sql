SELECT
    nullif(array_to_string([
        CASE word WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
            WHEN 'PLACE' THEN 'PL' WHEN 'BOULEVARD' THEN 'BLVD' WHEN 'EAST' THEN 'E'
            WHEN 'WEST' THEN 'W' ELSE word END
        FOR word IN string_split(replace(upper(replace(street_name, 'ß', 'ss')), '.', ''), ' ')
        IF word <> ''
    ], ' '), '') AS canonical_street,
    count(*) AS ticket_count, count(DISTINCT street_name) AS spellings
FROM {{time_total}}
GROUP BY canonical_street
