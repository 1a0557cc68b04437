SELECT county_normalized,
    (row_number() OVER (PARTITION BY county_normalized ORDER BY sum(n) DESC, street_name))::INT
        AS place,
    street_name, sum(n)::BIGINT AS ticket_count,
    first(violation_code ORDER BY violation_code IS NULL, n DESC, violation_code) AS top_code
FROM (
    SELECT county_normalized, street_name, violation_code, count(*) AS n
    FROM {{surviving_tickets}}
    WHERE street_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY county_normalized, street_name
QUALIFY place <= 10
