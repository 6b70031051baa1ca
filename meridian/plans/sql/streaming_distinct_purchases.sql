SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE quantity > 0)::BIGINT AS n_kept,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, coalesce(customer_id, '') FROM purchases WHERE quantity > 0))::BIGINT AS n_pairs
FROM purchases
