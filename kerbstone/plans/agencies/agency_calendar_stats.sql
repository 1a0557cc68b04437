WITH daily AS {{agency_daily_counts}}, years AS (
    SELECT DISTINCT issuing_agency, (year(issue_day) + month(issue_day) // 7)::INT AS fiscal_year
    FROM daily
), calendar AS (
    SELECT *, unnest(range(
        make_date(fiscal_year - 1, 7, 1), make_date(fiscal_year, 7, 1), INTERVAL 1 DAY
    ))::DATE AS issue_day
    FROM years
), filled AS (
    SELECT issuing_agency, fiscal_year, coalesce(ticket_count, 0) AS n,
        issue_day - (row_number() OVER (
            PARTITION BY issuing_agency, fiscal_year, n > 0 ORDER BY issue_day))::INT AS stretch
    FROM calendar LEFT JOIN daily USING (issuing_agency, issue_day)
)
SELECT issuing_agency, fiscal_year, (count(*) FILTER (n > 0))::INT AS active_days,
    avg(n) AS avg_tickets_per_day, stddev_samp(n) AS stddev_tickets_per_day,
    (max(run) FILTER (n > 0))::INT AS longest_active_run,
    coalesce(max(run) FILTER (n = 0), 0)::INT AS longest_idle_run
FROM (
    SELECT *, count(*) OVER (PARTITION BY issuing_agency, fiscal_year, n > 0, stretch) AS run
    FROM filled
)
GROUP BY ALL
