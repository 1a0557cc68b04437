SELECT issuing_agency, avg(ticket_count) AS avg_tickets_per_day,
    min(ticket_count) AS min_tickets_per_day, max(ticket_count) AS max_tickets_per_day,
    stddev_samp(ticket_count) AS stddev_tickets_per_day, count(*) AS active_days, agency_name
FROM {{agency_daily_counts}} LEFT JOIN agencies USING (issuing_agency)
GROUP BY ALL
