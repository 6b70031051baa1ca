WITH held AS (
  SELECT DISTINCT invoice_no, product_id FROM purchases
  WHERE quantity > 0 AND invoice_no IS NOT NULL AND product_id IS NOT NULL
), counts AS (
  SELECT product_id, count(*) AS n FROM held GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.product_id < b.product_id
  GROUP BY a.product_id, b.product_id HAVING count(*) >= 10
)
SELECT product_a, product_b, n_both, x.n AS n_a, y.n AS n_b,
       n_both::double * (SELECT count(DISTINCT invoice_no) FROM held) / (x.n::double * y.n) AS lift
FROM pairs JOIN counts x ON x.product_id = product_a JOIN counts y ON y.product_id = product_b
