SELECT issuing_agency, county_normalized, count(*) AS count, agency_name
FROM {{attributed_tickets}} LEFT JOIN agencies USING (issuing_agency)
GROUP BY ALL
