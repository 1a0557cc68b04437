SELECT report, place::INT AS place, label, sublabel, count
FROM (
    SELECT 'hotspots_street', row_number() OVER (ORDER BY count DESC, street_name NULLS FIRST),
        street_name, NULL, count
    FROM {{hotspots_street}}
    UNION ALL
    SELECT 'hotspots_county', row_number() OVER (ORDER BY count DESC, county_normalized),
        county_normalized, NULL, count
    FROM {{hotspots_county}}
    UNION ALL
    SELECT 'hotspots_monthly', row_number() OVER (ORDER BY year NULLS FIRST, month),
        year::TEXT, month::TEXT, count
    FROM {{hotspots_monthly}}
    UNION ALL
    SELECT 'hotspots_hourly', row_number() OVER (ORDER BY hour_24), hour_24::TEXT, NULL, count
    FROM {{hotspots_hourly}}
    UNION ALL
    SELECT 'violations_agency_county',
        row_number() OVER (ORDER BY count DESC, issuing_agency, county_normalized),
        issuing_agency, county_normalized, count
    FROM {{violations_agency_county}}
) AS ranked (report, place, label, sublabel, count)
WHERE place <= CASE report WHEN 'violations_agency_county' THEN 20 ELSE 10 END
