WITH l AS (SELECT file_name, line_no,
                  list_transform(string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ','),
                                 lambda x: trim(x, ' ')) AS f
           FROM point_lines WHERE starts_with(file_name, 'points/s3/')),
v AS (SELECT * FROM l WHERE len(f) = 3
        AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                    AND isfinite(TRY_CAST(x AS DOUBLE)))))
SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id,
       list_transform(f, lambda x: CAST(x AS DOUBLE)) AS vec, 1.0::DOUBLE AS weight
FROM v
