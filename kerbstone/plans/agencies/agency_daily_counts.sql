SELECT issuing_agency, issue_day, count(*) AS ticket_count FROM {{attributed_tickets}} GROUP BY ALL
