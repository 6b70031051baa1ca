WITH pts AS (SELECT point_id, vec, weight FROM weighted_points
             WHERE set_name = 's8' AND vec IS NOT NULL AND len(vec) = 8
               AND list_bool_and(list_transform(vec, lambda x: isfinite(x)))
               AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0),
pairs AS (SELECT a.point_id AS a_id, b.point_id AS b_id, sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3]) + (a.vec[4] - b.vec[4]) * (a.vec[4] - b.vec[4]) + (a.vec[5] - b.vec[5]) * (a.vec[5] - b.vec[5]) + (a.vec[6] - b.vec[6]) * (a.vec[6] - b.vec[6]) + (a.vec[7] - b.vec[7]) * (a.vec[7] - b.vec[7]) + (a.vec[8] - b.vec[8]) * (a.vec[8] - b.vec[8])) AS dist FROM pts a, pts b WHERE a.point_id <> b.point_id),
best AS (SELECT a_id, b_id, dist, row_number() OVER (PARTITION BY a_id ORDER BY dist, b_id) AS rn FROM pairs)
SELECT p.point_id, b.b_id AS nn_id, b.dist AS nn_dist FROM pts p LEFT JOIN best b ON b.a_id = p.point_id AND b.rn = 1
