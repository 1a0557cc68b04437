SELECT summons_number,
    year(issue_day)::INT AS year, month(issue_day)::INT AS month, day(issue_day)::INT AS day,
    concat_ws('-', year, month, day) AS date_str, hour_24,
    CASE WHEN hour_24 = -1 THEN 'Invalid' ELSE printf('%02d:%02d', hour_24, m) END
        AS violation_time_24
FROM {{ticket_rows}}
