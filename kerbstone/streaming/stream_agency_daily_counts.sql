SELECT issuing_agency, issue_day,
    count(DISTINCT (plate_id, street_name, violation_code, issued_at)) AS ticket_count, agency_name
FROM {{feed_rows}} LEFT JOIN agencies USING (issuing_agency)
WHERE issuing_agency IS NOT NULL AND issue_day IS NOT NULL
GROUP BY ALL
