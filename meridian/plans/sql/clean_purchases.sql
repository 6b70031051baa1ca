WITH listed AS (
  SELECT translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, min(country) AS country
  FROM countries GROUP BY ALL
)
SELECT DISTINCT invoice_no, translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id,
       description, quantity, invoice_ts, unit_price, nullif(trim(customer_id, ' '), '') AS customer_id,
       coalesce(l.country, trim(p.country, ' ')) AS country, received_ts
FROM purchases p
LEFT JOIN listed l ON l.folded = translate(trim(p.country, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
