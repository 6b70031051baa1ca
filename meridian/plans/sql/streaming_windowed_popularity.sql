SELECT CAST(timezone('UTC', invoice_ts) AS DATE) AS day, product_id,
       count(DISTINCT coalesce(customer_id, ''))::BIGINT AS popularity
FROM purchases
WHERE quantity > 0 AND received_ts <= invoice_ts + INTERVAL 24 HOURS
GROUP BY 1, 2
