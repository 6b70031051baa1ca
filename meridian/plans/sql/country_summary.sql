WITH rows_ AS (SELECT country, count(*)::BIGINT AS n_rows,
                      sum(CASE WHEN quantity > 0 THEN 1 ELSE 0 END)::BIGINT AS n_kept
               FROM purchases GROUP BY country),
k AS (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0),
d AS (SELECT country, count(DISTINCT cust)::BIGINT AS n_customers, count(DISTINCT product_id)::BIGINT AS n_products,
             count(DISTINCT (product_id, cust))::BIGINT AS n_pairs FROM k GROUP BY country),
names AS (SELECT country FROM purchases UNION SELECT country FROM countries)
SELECT n.country, coalesce(r.n_rows, 0)::BIGINT AS n_rows, coalesce(r.n_kept, 0)::BIGINT AS n_kept,
       coalesce(d.n_customers, 0)::BIGINT AS n_customers, coalesce(d.n_products, 0)::BIGINT AS n_products,
       coalesce(d.n_pairs, 0)::BIGINT AS n_pairs,
       n.country IN (SELECT country FROM countries) AS listed
FROM names n LEFT JOIN rows_ r ON r.country = n.country LEFT JOIN d ON d.country = n.country
