WITH k AS (SELECT p.product_id, coalesce(p.customer_id, '') AS cust, coalesce(c.region, 'Unknown') AS region
           FROM purchases p LEFT JOIN countries c ON c.country = p.country
           WHERE p.quantity > 0)
SELECT region, product_id, count(DISTINCT cust)::BIGINT AS popularity FROM k GROUP BY region, product_id
