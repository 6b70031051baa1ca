WITH pts AS (SELECT point_id, vec, weight FROM weighted_points
             WHERE set_name = 's3' AND vec IS NOT NULL AND len(vec) = 3
               AND list_bool_and(list_transform(vec, lambda x: isfinite(x)))
               AND weight IS NOT NULL AND isfinite(weight) AND weight >= 0),
first AS (SELECT * FROM pts ORDER BY point_id LIMIT 12),
d AS (SELECT sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3])) AS dist FROM first a JOIN first b ON a.point_id < b.point_id),
dv AS (SELECT vec, min(point_id) AS point_id FROM pts GROUP BY vec ORDER BY 2 LIMIT 12),
d2 AS (SELECT sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2]) + (a.vec[3] - b.vec[3]) * (a.vec[3] - b.vec[3])) AS dist FROM dv a JOIN dv b ON a.point_id < b.point_id)
SELECT coalesce((SELECT min(dist) FROM d WHERE dist > 0), (SELECT min(dist) FROM d2 WHERE dist > 0), 0.0) / 2 AS r_initial
