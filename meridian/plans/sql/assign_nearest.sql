WITH pts AS (SELECT point_id, any_value(lat) AS lat, any_value(lon) AS lon FROM pickups
             WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
             GROUP BY point_id),
centers(rank, clat, clon) AS (VALUES (1, 44.50::DOUBLE, 11.30::DOUBLE), (2, 44.60::DOUBLE, 11.40::DOUBLE),
             (3, 44.45::DOUBLE, 11.55::DOUBLE), (4, 44.65::DOUBLE, 11.25::DOUBLE), (5, 0.0::DOUBLE, 0.0::DOUBLE)),
near AS (SELECT point_id, lat, lon, rank::INTEGER AS center_rank, sqrt(d2) AS dist FROM (
           SELECT p.point_id, p.lat, p.lon, c.rank, (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon) AS d2,
                  row_number() OVER (PARTITION BY p.point_id ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.rank) AS rn
           FROM pts p, centers c) WHERE rn = 1)
SELECT point_id, center_rank, dist FROM near
