WITH pop AS (SELECT country, product_id, count(DISTINCT cust)::BIGINT AS popularity FROM (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0) k GROUP BY country, product_id),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id))::INTEGER AS rank FROM pop)
SELECT country, rank, product_id, popularity FROM ranked WHERE rank <= 3
