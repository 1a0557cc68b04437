SELECT summons_number, issue_day,
    CASE WHEN clock_readable THEN printf('%02d:%02d:00', lenient_hour, m) END AS time_24hr,
    violation_iso_timestamp
FROM {{ticket_rows}}
