-- The prepared rows of the yearly ticket file, repeats included.
SELECT * FROM {{prepared_rows}} WHERE source = 'tickets'
