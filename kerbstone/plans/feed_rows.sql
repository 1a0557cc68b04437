-- The prepared deliveries of the feed, repeats included.
SELECT * FROM {{prepared_rows}} WHERE source = 'feed'
