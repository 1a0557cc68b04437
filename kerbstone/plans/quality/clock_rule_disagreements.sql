SELECT violation_time, coalesce(minute_of_day // 60, -1) AS timestamp_hour, hour_24,
    count(*) AS row_count
FROM {{ticket_rows}}
WHERE timestamp_hour <> hour_24
GROUP BY ALL
