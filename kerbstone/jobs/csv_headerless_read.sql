SELECT
    nullif(fields[1], '') AS _c0, nullif(fields[2], '') AS _c1, nullif(fields[3], '') AS _c2,
    nullif(fields[4], '') AS _c3, nullif(fields[5], '') AS _c4, nullif(fields[6], '') AS _c5,
    nullif(fields[7], '') AS _c6, nullif(fields[8], '') AS _c7, nullif(fields[9], '') AS _c8,
    nullif(fields[10], '') AS _c9, nullif(fields[11], '') AS _c10, nullif(fields[12], '') AS _c11,
    nullif(fields[13], '') AS _c12, nullif(fields[14], '') AS _c13, nullif(fields[15], '') AS _c14,
    nullif(fields[16], '') AS _c15, nullif(fields[17], '') AS _c16, nullif(fields[18], '') AS _c17,
    nullif(fields[19], '') AS _c18
FROM {{split_lines}}
WHERE kind IN ('header', 'record')
