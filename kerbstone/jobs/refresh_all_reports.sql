SELECT 'offenders_total_new' AS table_name, count(*) AS row_count, NULL::BIGINT AS count_sum
FROM {{offenders_total}}
UNION ALL SELECT 'offenders_repeated_new', count(*), NULL FROM {{offenders_repeated}}
UNION ALL SELECT 'time_total', count(*), NULL FROM {{time_total}}
UNION ALL SELECT 'hotspots_street', count(*), sum(count)::BIGINT FROM {{hotspots_street}}
UNION ALL SELECT 'hotspots_county', count(*), sum(count)::BIGINT FROM {{hotspots_county}}
UNION ALL SELECT 'hotspots_monthly', count(*), sum(count)::BIGINT FROM {{hotspots_monthly}}
UNION ALL SELECT 'hotspots_hourly', count(*), sum(count)::BIGINT FROM {{hotspots_hourly}}
UNION ALL SELECT 'agency_daily_stats', count(*), NULL FROM {{agency_daily_stats}}
UNION ALL
SELECT 'violations_agency_county', count(*), sum(count)::BIGINT FROM {{violations_agency_county}}
