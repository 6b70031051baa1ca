WITH l AS (SELECT file_name, line_no, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
           FROM purchase_lines),
counts AS (SELECT file_name, count(*) AS n FROM purchase_lines GROUP BY 1),
copies AS (
  SELECT r.file_name FROM purchase_lines r
  JOIN purchase_lines o ON o.file_name = regexp_replace(r.file_name, '-resent\.csv$', '.csv')
                       AND o.line_no = r.line_no AND o.line = r.line
  WHERE suffix(r.file_name, '-resent.csv')
  GROUP BY r.file_name
  HAVING count(*) = (SELECT n FROM counts c WHERE c.file_name = r.file_name)
     AND count(*) = (SELECT n FROM counts c WHERE c.file_name = regexp_replace(r.file_name, '-resent\.csv$', '.csv'))),
v AS (SELECT * FROM l
      WHERE file_name NOT IN (SELECT file_name FROM copies)
        AND len(f) = 8 AND regexp_full_match(f[4], '-?[0-9]{1,18}')
        AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
        AND try_strptime(f[5], '%Y-%m-%d %H:%M') IS NOT NULL
        AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT file_name, line_no, f[1] AS invoice_no, f[2] AS product_id, nullif(f[3], '') AS description,
       CAST(f[4] AS BIGINT) AS quantity, CAST(strptime(f[5], '%Y-%m-%d %H:%M') AS TIMESTAMP) AS invoice_ts,
       CAST(f[6] AS DOUBLE) AS unit_price, nullif(f[7], '') AS customer_id, f[8] AS country
FROM v
