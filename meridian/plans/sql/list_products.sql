WITH pop AS (SELECT product_id, count(DISTINCT coalesce(customer_id, ''))::BIGINT AS popularity
             FROM purchases WHERE quantity > 0 AND country = 'Italy' GROUP BY product_id)
SELECT (row_number() OVER (ORDER BY product_id))::INTEGER AS rank, product_id, popularity FROM pop
