WITH k AS (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0),
t AS (SELECT product_id, cust, timezone('UTC', invoice_ts) AS ts FROM k),
a AS (SELECT product_id, count(DISTINCT cust)::BIGINT AS n FROM t
      WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2025-07-01' GROUP BY 1),
b AS (SELECT product_id, count(DISTINCT cust)::BIGINT AS n FROM t
      WHERE ts >= TIMESTAMP '2025-07-01' AND ts < TIMESTAMP '2026-01-01' GROUP BY 1),
p AS (SELECT product_id FROM a UNION SELECT product_id FROM b)
SELECT p.product_id, coalesce(a.n, 0)::BIGINT AS pop_a, coalesce(b.n, 0)::BIGINT AS pop_b,
       (coalesce(b.n, 0) - coalesce(a.n, 0))::BIGINT AS change
FROM p LEFT JOIN a ON a.product_id = p.product_id LEFT JOIN b ON b.product_id = p.product_id
