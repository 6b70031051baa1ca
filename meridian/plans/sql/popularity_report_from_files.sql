WITH l AS (SELECT file_name, line_no, line,
                  string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS f
           FROM purchase_lines),
v AS (SELECT f[2] AS product_id, CAST(f[4] AS BIGINT) AS quantity, f[7] AS customer_id, f[8] AS country
      FROM l WHERE len(f) = 8 AND regexp_full_match(f[4], '-?[0-9]{1,18}')),
pop AS (SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity FROM v WHERE quantity > 0 GROUP BY 1),
top AS (SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS rank, product_id, popularity
        FROM pop ORDER BY popularity DESC, product_id LIMIT 5)
SELECT rank, product_id, popularity,
       (SELECT count(*) FROM purchase_lines)::BIGINT AS n_rows,
       (SELECT count(*) FROM l WHERE NOT (len(f) = 8 AND regexp_full_match(f[4], '-?[0-9]{1,18}')))::BIGINT AS n_rejected,
       (SELECT sum(popularity) FROM pop)::BIGINT AS n_pairs
FROM top
