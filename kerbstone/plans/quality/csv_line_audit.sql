SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'badly_quoted') AS badly_quoted,
    count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'record' AND len(fields) < 19) AS short_lines,
    count(*) FILTER (kind = 'record' AND len(fields) > 19) AS long_lines,
    count(*) FILTER (kind = 'record' AND len(fields) = 19) AS complete_lines
FROM {{split_lines}}
GROUP BY file_name
