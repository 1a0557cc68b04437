SELECT min(summons_number) AS kept_summons, count(DISTINCT summons_number) AS summons_count,
    count(DISTINCT [plate_type]) AS plate_types, count(DISTINCT [vehicle_make]) AS makes,
    count(DISTINCT county_normalized) AS counties, count(DISTINCT [issuing_agency]) AS agency_codes,
    count(DISTINCT hour_24) AS hour_buckets
FROM {{ticket_rows}}
GROUP BY plate_id, street_name, violation_code, issued_at
HAVING greatest(plate_types, makes, counties, agency_codes, hour_buckets) > 1
