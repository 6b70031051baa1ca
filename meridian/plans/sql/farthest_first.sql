WITH pts AS MATERIALIZED (SELECT point_id, any_value(lat) AS lat, any_value(lon) AS lon FROM pickups
             WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
             GROUP BY point_id),
s0 AS MATERIALIZED (SELECT point_id, lat, lon, CAST('inf' AS DOUBLE) AS d2 FROM pts),
c1 AS MATERIALIZED (SELECT point_id, lat, lon, CAST(NULL AS DOUBLE) AS pd2 FROM pts ORDER BY point_id LIMIT 1),
s1 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s0 s, c1 c),
c2 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s1 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s2 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s1 s, c2 c),
c3 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s2 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s3 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s2 s, c3 c),
c4 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s3 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s4 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s3 s, c4 c),
c5 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s4 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s5 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s4 s, c5 c),
c6 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s5 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s6 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s5 s, c6 c),
c7 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s6 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s7 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s6 s, c7 c),
c8 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s7 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s8 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s7 s, c8 c),
c9 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s8 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s9 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s8 s, c9 c),
c10 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s9 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s10 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s9 s, c10 c),
c11 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s10 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s11 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s10 s, c11 c),
c12 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s11 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s12 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s11 s, c12 c),
c13 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s12 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s13 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s12 s, c13 c),
c14 AS MATERIALIZED (SELECT point_id, lat, lon, d2 AS pd2 FROM s13 WHERE d2 > 0 ORDER BY d2 DESC, point_id LIMIT 1),
s14 AS MATERIALIZED (SELECT s.point_id, s.lat, s.lon, least(s.d2, (s.lat - c.lat) * (s.lat - c.lat) + (s.lon - c.lon) * (s.lon - c.lon)) AS d2 FROM s13 s, c14 c),
picks AS (SELECT 1 AS rank, point_id, pd2 FROM c1 UNION ALL SELECT 2 AS rank, point_id, pd2 FROM c2 UNION ALL SELECT 3 AS rank, point_id, pd2 FROM c3 UNION ALL SELECT 4 AS rank, point_id, pd2 FROM c4 UNION ALL SELECT 5 AS rank, point_id, pd2 FROM c5 UNION ALL SELECT 6 AS rank, point_id, pd2 FROM c6 UNION ALL SELECT 7 AS rank, point_id, pd2 FROM c7 UNION ALL SELECT 8 AS rank, point_id, pd2 FROM c8 UNION ALL SELECT 9 AS rank, point_id, pd2 FROM c9 UNION ALL SELECT 10 AS rank, point_id, pd2 FROM c10 UNION ALL SELECT 11 AS rank, point_id, pd2 FROM c11 UNION ALL SELECT 12 AS rank, point_id, pd2 FROM c12 UNION ALL SELECT 13 AS rank, point_id, pd2 FROM c13 UNION ALL SELECT 14 AS rank, point_id, pd2 FROM c14)
SELECT rank::INTEGER AS rank, point_id, sqrt(pd2) AS pick_dist FROM picks
