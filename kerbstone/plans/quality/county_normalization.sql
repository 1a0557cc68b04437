SELECT violation_county, county_normalized, count(*) AS row_count FROM {{ticket_rows}} GROUP BY ALL
