WITH d(set_name, dim) AS (VALUES ('s2', 2), ('s3', 3), ('s8', 8), ('s16', 16), ('s64', 64)),
l AS (SELECT file_name, line_no, regexp_extract(file_name, '^points/([^/]+)/', 1) AS set_name,
             list_transform(string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ','),
                            lambda x: trim(x, ' ')) AS f
      FROM point_lines),
v AS (SELECT l.* FROM l JOIN d ON d.set_name = l.set_name
      WHERE len(l.f) = d.dim
        AND list_bool_and(list_transform(l.f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                      AND isfinite(TRY_CAST(x AS DOUBLE)))))
SELECT set_name, file_name, line_no,
       (row_number() OVER (PARTITION BY set_name ORDER BY file_name, line_no) - 1)::BIGINT AS id,
       list_transform(f, lambda x: CAST(x AS DOUBLE)) AS vec
FROM v
