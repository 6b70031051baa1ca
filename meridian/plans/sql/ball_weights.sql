WITH pts AS (SELECT point_id, vec, weight FROM weighted_points
             WHERE set_name = 's2' AND vec IS NOT NULL AND len(vec) = 2
               AND list_bool_and(list_transform(vec, lambda x: isfinite(x)))
               AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0),
pairs AS (SELECT a.point_id AS a_id, b.weight AS w, sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) AS dist FROM pts a, pts b)
SELECT a_id AS point_id, fsum(w) AS ball_weight FROM pairs WHERE dist <= 0.05 GROUP BY a_id
