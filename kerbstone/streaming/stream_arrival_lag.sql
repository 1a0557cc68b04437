SELECT received_at::DATE AS received_day, issuing_agency, count(*) AS deliveries,
    count(*) FILTER (issued_at IS NULL) AS undated,
    count(*) FILTER (received_at < issued_at) AS early,
    count(*) FILTER (received_at BETWEEN issued_at AND issued_at + INTERVAL 24 HOURS) AS on_time,
    count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late
FROM (SELECT DISTINCT feed_id, received_at, issuing_agency, issued_at FROM {{feed_rows}})
GROUP BY ALL
