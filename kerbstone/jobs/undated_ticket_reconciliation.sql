WITH timed AS (
    SELECT *,
        CASE WHEN issue_day IS NULL AND clock_readable
            THEN TIMESTAMP '1900-01-01' + to_minutes(minute_of_day) ELSE issued_at END AS moment,
        moment::DATE = DATE '1900-01-01' AS on_day
    FROM {{ticket_rows}}
), clean AS (
    SELECT * FROM timed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY plate_id, street_name, violation_code, moment ORDER BY summons_number)
), offenders AS (
    SELECT on_day, count(*) OVER (PARTITION BY plate_id) AS tickets FROM clean WHERE usable_plate
), attributed AS (
    SELECT * FROM clean WHERE issuing_agency IS NOT NULL AND issue_day IS NOT NULL
), fallback (table_name, row_count, count_sum, on_day) AS (
    SELECT 'time_total', count(*), NULL, count(*) FILTER (on_day) FROM clean
    UNION ALL SELECT 'offenders_total_new', count(*), NULL, count(*) FILTER (on_day) FROM offenders
    UNION ALL SELECT 'offenders_repeated_new', count(*), NULL, count(*) FILTER (on_day)
        FROM offenders WHERE tickets >= 5
    UNION ALL SELECT 'hotspots_street', count(DISTINCT [street_name]), sum(1), NULL FROM clean
    UNION ALL SELECT 'hotspots_county', count(DISTINCT county_normalized), sum(1), NULL FROM clean
    UNION ALL SELECT 'hotspots_monthly', count(DISTINCT [last_day(issue_day)]), sum(1), NULL FROM clean
    UNION ALL SELECT 'hotspots_hourly', count(DISTINCT hour_24), sum(1), NULL FROM clean
    UNION ALL SELECT 'agency_daily_stats', count(DISTINCT issuing_agency), NULL, NULL FROM attributed
    UNION ALL SELECT 'violations_agency_county',
        count(DISTINCT (issuing_agency, county_normalized)), sum(1), NULL FROM attributed
)
SELECT table_name, usual.row_count AS rows_default, fallback.row_count AS rows_fallback,
    usual.count_sum AS sum_default, fallback.count_sum::BIGINT AS sum_fallback,
    on_day AS rows_on_fallback_day
FROM {{refresh_all_reports}} AS usual JOIN fallback USING (table_name)
