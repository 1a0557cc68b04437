WITH tops AS (
    SELECT street_name, year(issue_day) * 12 + month(issue_day) AS month_number,
        row_number() OVER (PARTITION BY month_number ORDER BY count(*) DESC, street_name) AS place
    FROM {{surviving_tickets}}
    WHERE street_name IS NOT NULL AND issue_day IS NOT NULL
    GROUP BY street_name, month_number
    QUALIFY place <= 10 AND sum(count(*)) OVER (PARTITION BY month_number) > 100
), streaks AS (
    SELECT *,
        month_number - row_number() OVER (PARTITION BY street_name ORDER BY month_number) AS streak
    FROM tops
)
SELECT street_name, count(*)::INT AS months_in_top, min(place)::INT AS best_place,
    max(run)::INT AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY street_name, streak) AS run FROM streaks)
GROUP BY street_name
