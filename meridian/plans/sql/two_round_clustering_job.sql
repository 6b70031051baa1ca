WITH lines_ AS (SELECT file_name, line_no,
                  list_transform(string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ','),
                                 lambda x: trim(x, ' ')) AS f
           FROM point_lines WHERE starts_with(file_name, 'points/s2/')),
valid_ AS (SELECT * FROM lines_ WHERE len(f) = 2
        AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                    AND isfinite(TRY_CAST(x AS DOUBLE))))),
pk AS MATERIALIZED (SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS point_id,
                    CAST(f[1] AS DOUBLE) AS lat, CAST(f[2] AS DOUBLE) AS lon FROM valid_),
s0 AS MATERIALIZED (SELECT point_id, (point_id % 4)::INTEGER AS part, lat, lon, CAST('inf' AS DOUBLE) AS d2, 0 AS owner FROM pk),
c1 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY point_id) AS rn FROM s0) WHERE rn = 1),
s1 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 1 ELSE s.owner END AS owner
    FROM s0 s LEFT JOIN c1 c ON c.part = s.part),
c2 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s1) WHERE rn = 1 AND d2 > 0),
s2 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 2 ELSE s.owner END AS owner
    FROM s1 s LEFT JOIN c2 c ON c.part = s.part),
c3 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s2) WHERE rn = 1 AND d2 > 0),
s3 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 3 ELSE s.owner END AS owner
    FROM s2 s LEFT JOIN c3 c ON c.part = s.part),
c4 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s3) WHERE rn = 1 AND d2 > 0),
s4 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 4 ELSE s.owner END AS owner
    FROM s3 s LEFT JOIN c4 c ON c.part = s.part),
c5 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s4) WHERE rn = 1 AND d2 > 0),
s5 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 5 ELSE s.owner END AS owner
    FROM s4 s LEFT JOIN c5 c ON c.part = s.part),
c6 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s5) WHERE rn = 1 AND d2 > 0),
s6 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 6 ELSE s.owner END AS owner
    FROM s5 s LEFT JOIN c6 c ON c.part = s.part),
c7 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s6) WHERE rn = 1 AND d2 > 0),
s7 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 7 ELSE s.owner END AS owner
    FROM s6 s LEFT JOIN c7 c ON c.part = s.part),
c8 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s7) WHERE rn = 1 AND d2 > 0),
s8 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 8 ELSE s.owner END AS owner
    FROM s7 s LEFT JOIN c8 c ON c.part = s.part),
c9 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s8) WHERE rn = 1 AND d2 > 0),
s9 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 9 ELSE s.owner END AS owner
    FROM s8 s LEFT JOIN c9 c ON c.part = s.part),
c10 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s9) WHERE rn = 1 AND d2 > 0),
s10 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 10 ELSE s.owner END AS owner
    FROM s9 s LEFT JOIN c10 c ON c.part = s.part),
c11 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s10) WHERE rn = 1 AND d2 > 0),
s11 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 11 ELSE s.owner END AS owner
    FROM s10 s LEFT JOIN c11 c ON c.part = s.part),
c12 AS MATERIALIZED (SELECT part, point_id, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY part ORDER BY d2 DESC, point_id) AS rn FROM s11) WHERE rn = 1 AND d2 > 0),
s12 AS MATERIALIZED (SELECT s.point_id, s.part, s.lat, s.lon,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) ELSE s.d2 END AS d2,
        CASE WHEN c.point_id IS NOT NULL AND (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon) < s.d2 THEN 12 ELSE s.owner END AS owner
    FROM s11 s LEFT JOIN c12 c ON c.part = s.part),
picks AS (SELECT 1 AS rank, part, point_id, lat, lon FROM c1 UNION ALL SELECT 2 AS rank, part, point_id, lat, lon FROM c2 UNION ALL SELECT 3 AS rank, part, point_id, lat, lon FROM c3 UNION ALL SELECT 4 AS rank, part, point_id, lat, lon FROM c4 UNION ALL SELECT 5 AS rank, part, point_id, lat, lon FROM c5 UNION ALL SELECT 6 AS rank, part, point_id, lat, lon FROM c6 UNION ALL SELECT 7 AS rank, part, point_id, lat, lon FROM c7 UNION ALL SELECT 8 AS rank, part, point_id, lat, lon FROM c8 UNION ALL SELECT 9 AS rank, part, point_id, lat, lon FROM c9 UNION ALL SELECT 10 AS rank, part, point_id, lat, lon FROM c10 UNION ALL SELECT 11 AS rank, part, point_id, lat, lon FROM c11 UNION ALL SELECT 12 AS rank, part, point_id, lat, lon FROM c12),
wt AS (SELECT part, owner, count(*)::DOUBLE AS weight FROM s12 GROUP BY part, owner),
pts AS MATERIALIZED (SELECT p.part * 100000 + p.rank AS key, p.point_id AS input_id, [p.lat, p.lon] AS vec,
                 coalesce(w.weight, 0.0) AS weight FROM picks p LEFT JOIN wt w ON w.part = p.part AND w.owner = p.rank),
first_ AS (SELECT * FROM pts ORDER BY key LIMIT 12),
dv AS (SELECT vec, min(key) AS key FROM pts GROUP BY vec ORDER BY 2 LIMIT 12),
r0 AS MATERIALIZED (SELECT coalesce(
                 (SELECT min(sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]))) FROM first_ a JOIN first_ b ON a.key < b.key WHERE sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) > 0),
                 (SELECT min(sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]))) FROM dv a JOIN dv b ON a.key < b.key WHERE sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) > 0),
                 0.0) / 2 AS r),
g AS (SELECT range AS g, (SELECT r FROM r0) * pow(2, range) AS r FROM range(24)),
pairs AS MATERIALIZED (SELECT a.key AS a_id, b.key AS b_id, b.weight AS w, sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) AS dist FROM pts a, pts b WHERE sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) <= (1 + 2 * 2.0) * (SELECT max(r) FROM g)),
u0 AS MATERIALIZED (SELECT g.g, p.key, p.vec, p.weight FROM g, pts p),
c_1 AS MATERIALIZED (SELECT g, key FROM (
          SELECT g.g, p.a_id AS key, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 2.0) * g.r
                 JOIN u0 u ON u.g = g.g AND u.key = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u1 AS MATERIALIZED (SELECT u.* FROM u0 u WHERE NOT EXISTS (
          SELECT 1 FROM c_1 JOIN pts c ON c.key = c_1.key JOIN g ON g.g = c_1.g
          WHERE c_1.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2])) <= (3 + 4 * 2.0) * g.r)),
c_2 AS MATERIALIZED (SELECT g, key FROM (
          SELECT g.g, p.a_id AS key, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 2.0) * g.r
                 JOIN u1 u ON u.g = g.g AND u.key = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u2 AS MATERIALIZED (SELECT u.* FROM u1 u WHERE NOT EXISTS (
          SELECT 1 FROM c_2 JOIN pts c ON c.key = c_2.key JOIN g ON g.g = c_2.g
          WHERE c_2.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2])) <= (3 + 4 * 2.0) * g.r)),
c_3 AS MATERIALIZED (SELECT g, key FROM (
          SELECT g.g, p.a_id AS key, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 2.0) * g.r
                 JOIN u2 u ON u.g = g.g AND u.key = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u3 AS MATERIALIZED (SELECT u.* FROM u2 u WHERE NOT EXISTS (
          SELECT 1 FROM c_3 JOIN pts c ON c.key = c_3.key JOIN g ON g.g = c_3.g
          WHERE c_3.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2])) <= (3 + 4 * 2.0) * g.r)),
c_4 AS MATERIALIZED (SELECT g, key FROM (
          SELECT g.g, p.a_id AS key, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 2.0) * g.r
                 JOIN u3 u ON u.g = g.g AND u.key = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u4 AS MATERIALIZED (SELECT u.* FROM u3 u WHERE NOT EXISTS (
          SELECT 1 FROM c_4 JOIN pts c ON c.key = c_4.key JOIN g ON g.g = c_4.g
          WHERE c_4.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2])) <= (3 + 4 * 2.0) * g.r)),
c_5 AS MATERIALIZED (SELECT g, key FROM (
          SELECT g.g, p.a_id AS key, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 2.0) * g.r
                 JOIN u4 u ON u.g = g.g AND u.key = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u5 AS MATERIALIZED (SELECT u.* FROM u4 u WHERE NOT EXISTS (
          SELECT 1 FROM c_5 JOIN pts c ON c.key = c_5.key JOIN g ON g.g = c_5.g
          WHERE c_5.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2])) <= (3 + 4 * 2.0) * g.r)),
chosen AS (SELECT g, 1 AS rank, key FROM c_1 UNION ALL SELECT g, 2 AS rank, key FROM c_2 UNION ALL SELECT g, 3 AS rank, key FROM c_3 UNION ALL SELECT g, 4 AS rank, key FROM c_4 UNION ALL SELECT g, 5 AS rank, key FROM c_5),
left_ AS (SELECT g.g, coalesce((SELECT fsum(weight) FROM u5 u WHERE u.g = g.g), 0.0) AS unc FROM g),
best AS (SELECT min(g) AS g FROM left_ WHERE unc <= 6),
sol AS (SELECT c.rank::INTEGER AS rank, p.input_id AS point_id, p.vec, (SELECT r FROM r0) AS r_initial, g.r AS r_final,
                 (g.g + 1)::INTEGER AS n_guesses, l.unc AS uncovered_weight
               FROM chosen c JOIN best ON c.g = best.g JOIN g ON g.g = c.g JOIN left_ l ON l.g = c.g JOIN pts p ON p.key = c.key), near AS (SELECT q.point_id, min(sqrt((q.lat - s.vec[1]) * (q.lat - s.vec[1]) + (q.lon - s.vec[2]) * (q.lon - s.vec[2]))) AS d
             FROM pk q, sol s GROUP BY q.point_id)
SELECT (SELECT count(*) FROM pk)::BIGINT AS n_points,
       (SELECT count(*) FROM lines_)::BIGINT - (SELECT count(*) FROM valid_)::BIGINT AS n_rejected,
       5 AS k, 6 AS z, 4 AS parts, (SELECT count(*) FROM pts)::BIGINT AS coreset_rows,
       any_value(r_initial) AS r_initial, any_value(r_final) AS r_final, any_value(n_guesses) AS n_guesses,
       any_value(uncovered_weight) AS uncovered_weight,
       (SELECT CASE WHEN count(*) = 7 THEN min(d) ELSE 0.0 END FROM (SELECT d FROM near ORDER BY d DESC LIMIT 7)) AS objective,
       list(point_id ORDER BY rank) AS center_ids
FROM sol
