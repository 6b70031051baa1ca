SELECT count(*)::BIGINT AS n_rows FROM purchases
