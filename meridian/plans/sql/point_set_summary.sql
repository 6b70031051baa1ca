WITH d(set_name, dim) AS (VALUES ('s2', 2), ('s3', 3), ('s8', 8), ('s16', 16), ('s64', 64)),
w AS (SELECT p.*, d.dim,
             p.vec IS NOT NULL AND d.dim IS NOT NULL AND len(p.vec) = d.dim
             AND coalesce(list_bool_and(list_transform(p.vec, lambda x: isfinite(x))), false)
             AND p.weight IS NOT NULL AND isfinite(p.weight) AND p.weight >= 0 AS ok
      FROM weighted_points p LEFT JOIN d ON d.set_name = p.set_name),
coords AS (SELECT set_name, i, min(vec[i]) AS lo, max(vec[i]) AS hi
           FROM (SELECT set_name, vec, unnest(range(1, dim + 1)) AS i FROM w WHERE ok) GROUP BY set_name, i),
box AS (SELECT set_name, list(lo ORDER BY i) AS box_min, list(hi ORDER BY i) AS box_max FROM coords GROUP BY set_name)
SELECT w.set_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE ok)::BIGINT AS n_valid,
       fsum(weight) FILTER (WHERE ok) AS total_weight, any_value(b.box_min) AS box_min, any_value(b.box_max) AS box_max
FROM w LEFT JOIN box b ON b.set_name = w.set_name GROUP BY w.set_name
