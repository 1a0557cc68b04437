SELECT summons_number,
    concat_ws(',',
        CASE WHEN NOT usable_plate THEN 'unusable_plate' END,
        CASE WHEN issue_day IS NULL THEN 'bad_date' END,
        CASE WHEN NOT clock_readable THEN 'unreadable_clock' END,
        CASE WHEN minute_of_day IS NULL THEN 'clock_out_of_range' END,
        CASE WHEN issuing_agency IS NULL THEN 'no_agency'
             WHEN agency_name IS NULL THEN 'unknown_agency' END,
        CASE WHEN county_normalized = 'OTHER' THEN 'unmapped_county' END) AS reasons,
    len(string_split(reasons, ','))::INT AS reason_count
FROM {{ticket_rows}} LEFT JOIN agencies USING (issuing_agency)
WHERE reasons <> ''
