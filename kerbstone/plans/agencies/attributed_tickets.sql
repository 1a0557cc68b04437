-- The clean tickets that have both an agency and an issue day.
SELECT * FROM {{surviving_tickets}} WHERE issuing_agency IS NOT NULL AND issue_day IS NOT NULL
