WITH RECURSIVE links AS MATERIALIZED {{street_moves}}, streets AS MATERIALIZED (
    SELECT street_name, sum(arriving)::BIGINT AS moves_in, sum(leaving)::BIGINT AS moves_out,
        count(*) OVER () AS n
    FROM (
        SELECT to_street AS street_name, moves AS arriving, 0 AS leaving FROM links
        UNION ALL SELECT from_street, 0, moves FROM links
    )
    GROUP BY street_name
), scores AS (
    SELECT 0 AS iteration, street_name, moves_in, moves_out, 1 / n AS score FROM streets
    UNION ALL
    SELECT spread.iteration + 1, street_name, moves_in, moves_out,
        0.15 / n + 0.85 * (coalesce(passed.amount, 0) + coalesce(spread.amount, 0) / n)
    FROM streets
    LEFT JOIN (
        SELECT to_street AS street_name, sum(score * moves / moves_out) AS amount
        FROM scores JOIN links ON from_street = scores.street_name
        GROUP BY to_street
    ) AS passed USING (street_name)
    JOIN (
        SELECT iteration, sum(score) FILTER (moves_out = 0) AS amount FROM scores GROUP BY ALL
    ) AS spread ON spread.iteration < 20
)
SELECT street_name, moves_in, moves_out, score FROM scores WHERE iteration = 20
