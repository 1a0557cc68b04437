WITH survivors AS {{surviving_records}}
SELECT report, street_name, county_normalized, year, month, hour_24, count(*) AS count
FROM (
    SELECT 'hotspots_street' AS report, street_name FROM survivors
    UNION ALL BY NAME SELECT 'hotspots_county' AS report, county_normalized FROM survivors
    UNION ALL BY NAME SELECT 'hotspots_hourly' AS report, hour_24 FROM survivors
    UNION ALL BY NAME
    SELECT 'hotspots_monthly' AS report, year(issue_day)::INT AS year, month(issue_day)::INT AS month
    FROM survivors
)
GROUP BY ALL
