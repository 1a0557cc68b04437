SELECT * FROM (
    SELECT 'hotspots_street' AS report, street_name AS bucket, count FROM {{hotspots_street}}
    UNION ALL SELECT 'hotspots_county', * FROM {{hotspots_county}}
    UNION ALL
    SELECT 'hotspots_monthly', printf('%04d-%02d', year, month), count FROM {{hotspots_monthly}}
)
WHERE count > 100
