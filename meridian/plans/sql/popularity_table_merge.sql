SELECT product_id, count(DISTINCT coalesce(customer_id, ''))::BIGINT AS popularity,
       min(CAST(timezone('UTC', received_ts) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', received_ts) AS DATE)) AS last_day
FROM purchases WHERE quantity > 0 GROUP BY product_id
