SELECT product_id, count(*)::BIGINT AS n_rows FROM purchases WHERE quantity > 0 GROUP BY product_id
