WITH delivered AS (
    SELECT feed_id, summons_number, row(*COLUMNS(* EXCLUDE (feed_id, received_at))) AS content
    FROM ticket_feed
), filed AS (
    SELECT DISTINCT summons_number, row(*COLUMNS(*)) AS on_file FROM tickets
)
SELECT summons_number, count(DISTINCT feed_id) AS deliveries, count(DISTINCT content) AS versions,
    CASE WHEN count(on_file) = 0 THEN 'new'
         WHEN bool_and(content IS NOT DISTINCT FROM on_file) THEN 'confirmed'
         ELSE 'differs' END AS status
FROM delivered LEFT JOIN filed USING (summons_number)
GROUP BY summons_number
