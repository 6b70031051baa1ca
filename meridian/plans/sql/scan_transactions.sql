WITH l AS (SELECT file_name, line_no, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
           FROM purchase_lines)
SELECT file_name, line_no, f[2] AS product_id, CAST(f[4] AS BIGINT) AS quantity, f[7] AS customer_id, f[8] AS country
FROM l WHERE len(f) = 8 AND regexp_full_match(f[4], '-?[0-9]{1,18}')
