WITH l AS (SELECT file_name, line_no, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
           FROM purchase_lines),
r AS (SELECT file_name, line_no, line,
             CASE WHEN len(f) <> 8 THEN 'field_count'
                  WHEN NOT regexp_full_match(f[4], '-?[0-9]{1,18}') THEN 'quantity'
                  WHEN NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                       OR try_strptime(f[5], '%Y-%m-%d %H:%M') IS NULL THEN 'time'
                  WHEN NOT regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'price'
             END AS reason
      FROM l)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
