SELECT issuing_agency, agency_name,
    CASE WHEN issuing_agency IS NULL THEN 'missing' WHEN agency_name IS NULL THEN 'unlisted'
         WHEN count(summons_number) = 0 THEN 'unused' ELSE 'matched' END AS status,
    count(summons_number) AS row_count
FROM tickets FULL JOIN agencies USING (issuing_agency)
GROUP BY issuing_agency, agency_name
