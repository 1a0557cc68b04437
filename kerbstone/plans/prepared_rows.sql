-- The rows of every input, told apart by `source`, with the day, clocks, timestamp and county.
WITH inputs AS (
    SELECT 'tickets' AS source, * FROM tickets
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM ticket_feed
    UNION ALL BY NAME SELECT 'corrected' AS source, * FROM {{apply_corrections}}
    UNION ALL BY NAME SELECT 'winners' AS source, * FROM {{winning_rows}}
    UNION ALL BY NAME
    SELECT 'csv' AS source, summons_number AS summons_text, * EXCLUDE (summons_number)
    FROM {{csv_ticket_load}}
), parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                AND right(issue_date, 4) <> '0000'
            THEN try_strptime(issue_date, '%m/%d/%Y')::DATE END AS issue_day,
        try_cast(regexp_extract(violation_time[1:2], '^[\s\v]*([-+]?[0-9]+)[\s\v]*$', 1) AS INT) AS h,
        try_cast(regexp_extract(violation_time[3:4], '^[\s\v]*([-+]?[0-9]+)[\s\v]*$', 1) AS INT) AS m,
        violation_time[5:5] AS marker
    FROM inputs
), clocks AS (
    SELECT *,
        h IS NOT NULL AND m IS NOT NULL AND marker <> '' AS clock_readable,
        CASE WHEN marker IN ('P', 'p') AND h <> 12 THEN h + 12
             WHEN marker IN ('A', 'a') AND h = 12 THEN 0 ELSE h END AS lenient_hour,
        CASE WHEN marker = 'P' AND h < 12 THEN h + 12
             WHEN marker = 'A' AND h = 12 THEN 0 ELSE h END AS strict_hour,
        CASE WHEN NOT clock_readable THEN 0
             WHEN lenient_hour BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59
             THEN lenient_hour * 60 + m END AS minute_of_day
    FROM parts
)
SELECT *,
    issue_day::TIMESTAMP + to_minutes(minute_of_day) AS issued_at,
    strftime(issued_at, '%Y-%m-%dT%H:%M:%SZ') AS violation_iso_timestamp,
    CASE WHEN strict_hour <= 23 AND regexp_full_match(
            violation_time, '[0-9]{4}[APap](\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
        THEN strict_hour ELSE -1 END AS hour_24,
    CASE WHEN violation_county IN ('NY', 'NYC', 'MANHATTAN') THEN 'MANHATTAN'
         WHEN violation_county IN ('K', 'KINGS') THEN 'BROOKLYN'
         WHEN violation_county IN ('Q', 'QUEEN', 'QUEENS') THEN 'QUEENS'
         WHEN violation_county IN ('BX', 'BRONX') THEN 'BRONX'
         WHEN violation_county IN ('R', 'RICH', 'RC') THEN 'RICHMOND'
         ELSE 'OTHER' END AS county_normalized,
    coalesce(plate_id <> 'BLANKPLATE', false) AS usable_plate
FROM clocks
