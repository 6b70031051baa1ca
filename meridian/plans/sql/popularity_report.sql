WITH pop AS (SELECT product_id, count(DISTINCT cust)::BIGINT AS popularity FROM (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0) k GROUP BY product_id),
top AS (SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS rank, product_id, popularity
        FROM pop ORDER BY popularity DESC, product_id LIMIT 5)
SELECT rank, product_id, popularity,
       (SELECT count(*) FROM purchases)::BIGINT AS n_rows,
       (SELECT sum(popularity) FROM pop)::BIGINT AS n_pairs
FROM top
