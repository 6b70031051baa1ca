SELECT product_id, count(DISTINCT cust)::BIGINT AS popularity FROM (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0) k GROUP BY product_id
