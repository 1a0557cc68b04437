WITH by_street AS (
    SELECT nullif(ltrim(trim(violation_location, ' '), '0'), '') AS precinct, street_name,
        count(*) AS tickets
    FROM {{surviving_tickets}}
    GROUP BY ALL
)
SELECT precinct, sum(tickets)::BIGINT AS ticket_count, count(street_name) AS street_count,
    first(street_name ORDER BY tickets DESC, street_name)
        FILTER (street_name IS NOT NULL) AS top_street
FROM by_street
GROUP BY precinct
