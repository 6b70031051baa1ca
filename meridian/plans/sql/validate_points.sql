WITH d(set_name, dim) AS (VALUES ('s2', 2), ('s3', 3), ('s8', 8), ('s16', 16), ('s64', 64)),
r AS (SELECT w.point_id, w.set_name,
             CASE WHEN w.vec IS NULL THEN 'null_vec'
                  WHEN d.dim IS NULL OR len(w.vec) <> d.dim THEN 'wrong_dimension'
                  WHEN NOT coalesce(list_bool_and(list_transform(w.vec, lambda x: isfinite(x))), false) THEN 'non_finite'
                  WHEN w.weight IS NULL OR NOT isfinite(w.weight) OR w.weight < 0 THEN 'bad_weight'
             END AS reason
      FROM weighted_points w LEFT JOIN d ON d.set_name = w.set_name)
SELECT point_id, set_name, reason FROM r WHERE reason IS NOT NULL
