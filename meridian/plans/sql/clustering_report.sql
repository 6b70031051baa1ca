WITH pts AS MATERIALIZED (SELECT point_id, vec, weight FROM weighted_points
             WHERE set_name = 's3' AND vec IS NOT NULL AND len(vec) = 3
               AND list_bool_and(list_transform(vec, lambda x: isfinite(x)))
               AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0),
first_ AS (SELECT * FROM pts ORDER BY point_id LIMIT 12),
dv AS (SELECT vec, min(point_id) AS point_id FROM pts GROUP BY vec ORDER BY 2 LIMIT 12),
r0 AS MATERIALIZED (SELECT coalesce(
                 (SELECT min(sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3]))) FROM first_ a JOIN first_ b ON a.point_id < b.point_id WHERE sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3])) > 0),
                 (SELECT min(sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3]))) FROM dv a JOIN dv b ON a.point_id < b.point_id WHERE sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3])) > 0),
                 0.0) / 2 AS r),
g AS (SELECT range AS g, (SELECT r FROM r0) * pow(2, range) AS r FROM range(24)),
pairs AS MATERIALIZED (SELECT a.point_id AS a_id, b.point_id AS b_id, b.weight AS w, sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3])) AS dist FROM pts a, pts b),
u0 AS MATERIALIZED (SELECT g.g, p.point_id, p.vec, p.weight FROM g, pts p),
c1 AS MATERIALIZED (SELECT g, point_id FROM (
          SELECT g.g, p.a_id AS point_id, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 0) * g.r
                 JOIN u0 u ON u.g = g.g AND u.point_id = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u1 AS MATERIALIZED (SELECT u.* FROM u0 u WHERE NOT EXISTS (
          SELECT 1 FROM c1 JOIN pts c ON c.point_id = c1.point_id JOIN g ON g.g = c1.g
          WHERE c1.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2]) + (u.vec[3] - c.vec[3]) * (u.vec[3] - c.vec[3])) <= (3 + 4 * 0) * g.r)),
c2 AS MATERIALIZED (SELECT g, point_id FROM (
          SELECT g.g, p.a_id AS point_id, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 0) * g.r
                 JOIN u1 u ON u.g = g.g AND u.point_id = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u2 AS MATERIALIZED (SELECT u.* FROM u1 u WHERE NOT EXISTS (
          SELECT 1 FROM c2 JOIN pts c ON c.point_id = c2.point_id JOIN g ON g.g = c2.g
          WHERE c2.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2]) + (u.vec[3] - c.vec[3]) * (u.vec[3] - c.vec[3])) <= (3 + 4 * 0) * g.r)),
c3 AS MATERIALIZED (SELECT g, point_id FROM (
          SELECT g.g, p.a_id AS point_id, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 0) * g.r
                 JOIN u2 u ON u.g = g.g AND u.point_id = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u3 AS MATERIALIZED (SELECT u.* FROM u2 u WHERE NOT EXISTS (
          SELECT 1 FROM c3 JOIN pts c ON c.point_id = c3.point_id JOIN g ON g.g = c3.g
          WHERE c3.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2]) + (u.vec[3] - c.vec[3]) * (u.vec[3] - c.vec[3])) <= (3 + 4 * 0) * g.r)),
c4 AS MATERIALIZED (SELECT g, point_id FROM (
          SELECT g.g, p.a_id AS point_id, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 0) * g.r
                 JOIN u3 u ON u.g = g.g AND u.point_id = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u4 AS MATERIALIZED (SELECT u.* FROM u3 u WHERE NOT EXISTS (
          SELECT 1 FROM c4 JOIN pts c ON c.point_id = c4.point_id JOIN g ON g.g = c4.g
          WHERE c4.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2]) + (u.vec[3] - c.vec[3]) * (u.vec[3] - c.vec[3])) <= (3 + 4 * 0) * g.r)),
c5 AS MATERIALIZED (SELECT g, point_id FROM (
          SELECT g.g, p.a_id AS point_id, fsum(p.w) AS bw,
                 row_number() OVER (PARTITION BY g.g ORDER BY fsum(p.w) DESC, p.a_id) AS rn
          FROM g JOIN pairs p ON p.dist <= (1 + 2 * 0) * g.r
                 JOIN u4 u ON u.g = g.g AND u.point_id = p.b_id
          GROUP BY g.g, p.a_id) WHERE rn = 1 AND bw > 0),
u5 AS MATERIALIZED (SELECT u.* FROM u4 u WHERE NOT EXISTS (
          SELECT 1 FROM c5 JOIN pts c ON c.point_id = c5.point_id JOIN g ON g.g = c5.g
          WHERE c5.g = u.g AND sqrt((u.vec[1] - c.vec[1]) * (u.vec[1] - c.vec[1]) + (u.vec[2] - c.vec[2]) * (u.vec[2] - c.vec[2]) + (u.vec[3] - c.vec[3]) * (u.vec[3] - c.vec[3])) <= (3 + 4 * 0) * g.r)),
picks AS (SELECT g, 1 AS rank, point_id FROM c1 UNION ALL SELECT g, 2 AS rank, point_id FROM c2 UNION ALL SELECT g, 3 AS rank, point_id FROM c3 UNION ALL SELECT g, 4 AS rank, point_id FROM c4 UNION ALL SELECT g, 5 AS rank, point_id FROM c5),
left_ AS (SELECT g.g, coalesce((SELECT fsum(weight) FROM u5 u WHERE u.g = g.g), 0.0) AS unc FROM g),
best AS (SELECT min(g) AS g FROM left_ WHERE unc <= 6),
sol AS (SELECT p.rank::INTEGER AS rank, p.point_id, (SELECT r FROM r0) AS r_initial, g.r AS r_final,
                 (g.g + 1)::INTEGER AS n_guesses, l.unc AS uncovered_weight
               FROM picks p JOIN best ON p.g = best.g JOIN g ON g.g = p.g JOIN left_ l ON l.g = p.g)
SELECT (SELECT count(*) FROM pts)::BIGINT AS n_points, 5 AS k, 6 AS z, CAST(NULL AS INTEGER) AS parts,
       any_value(r_initial) AS r_initial, any_value(r_final) AS r_final, any_value(n_guesses) AS n_guesses,
       any_value(uncovered_weight) AS uncovered_weight,
       (SELECT CASE WHEN count(*) = 7 THEN min(d) ELSE 0.0 END FROM (
          SELECT min(sqrt((p.vec[1] - c.vec[1]) * (p.vec[1] - c.vec[1]) + (p.vec[2] - c.vec[2]) * (p.vec[2] - c.vec[2])
                          + (p.vec[3] - c.vec[3]) * (p.vec[3] - c.vec[3]))) AS d
          FROM pts p, sol s JOIN pts c ON c.point_id = s.point_id GROUP BY p.point_id ORDER BY d DESC LIMIT 7)) AS objective
FROM sol
