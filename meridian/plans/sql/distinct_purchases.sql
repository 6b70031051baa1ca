SELECT DISTINCT product_id, coalesce(customer_id, '') AS customer_id FROM purchases WHERE quantity > 0
