SELECT issuing_agency, agency_name, ticket_count,
    manhattan / nullif(sum(manhattan) OVER (), 0) AS manhattan_share,
    brooklyn / nullif(sum(brooklyn) OVER (), 0) AS brooklyn_share,
    queens / nullif(sum(queens) OVER (), 0) AS queens_share,
    bronx / nullif(sum(bronx) OVER (), 0) AS bronx_share,
    richmond / nullif(sum(richmond) OVER (), 0) AS richmond_share,
    other / nullif(sum(other) OVER (), 0) AS other_share
FROM (
    SELECT issuing_agency, count(*) AS ticket_count,
        count(*) FILTER (county_normalized = 'MANHATTAN') AS manhattan,
        count(*) FILTER (county_normalized = 'BROOKLYN') AS brooklyn,
        count(*) FILTER (county_normalized = 'QUEENS') AS queens,
        count(*) FILTER (county_normalized = 'BRONX') AS bronx,
        count(*) FILTER (county_normalized = 'RICHMOND') AS richmond,
        count(*) FILTER (county_normalized = 'OTHER') AS other
    FROM {{attributed_tickets}}
    GROUP BY ALL
)
LEFT JOIN agencies USING (issuing_agency)
