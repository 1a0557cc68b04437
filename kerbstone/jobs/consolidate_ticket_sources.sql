WITH winners AS (SELECT * FROM {{prepared_rows}} WHERE source = 'winners')
SELECT summons_number, plate_id, street_name, violation_code, violation_iso_timestamp,
    issuing_agency, county_normalized, origin AS source, count(*) OVER ticket AS summons_count
FROM winners
WINDOW ticket AS (PARTITION BY plate_id, street_name, violation_code, issued_at)
QUALIFY summons_number = min(summons_number) OVER ticket
