WITH pts AS (SELECT point_id, any_value(lat) AS lat, any_value(lon) AS lon FROM pickups
             WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
             GROUP BY point_id)
SELECT point_id, (point_id % 4)::INTEGER AS part FROM pts
