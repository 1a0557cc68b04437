SELECT *, median(ticket_count) OVER same_weekday AS usual_count,
    CASE WHEN ticket_count > 2 * usual_count THEN 'high'
         WHEN 2 * ticket_count < usual_count THEN 'low' END AS direction
FROM {{agency_daily_counts}}
WINDOW same_weekday AS (PARTITION BY issuing_agency, isodow(issue_day))
QUALIFY count(*) OVER same_weekday >= 5 AND direction IS NOT NULL
