WITH p AS (SELECT DISTINCT point_id, CASE WHEN lat = 0 THEN 0.0 ELSE lat END AS lat,
                                 CASE WHEN lon = 0 THEN 0.0 ELSE lon END AS lon
           FROM pickups WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT lat, lon, count(DISTINCT point_id)::BIGINT AS n_points, min(point_id) AS first_id
FROM p GROUP BY lat, lon HAVING count(DISTINCT point_id) >= 2
