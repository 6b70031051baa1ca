SELECT cust AS customer_id, count(DISTINCT product_id)::BIGINT AS n_products,
       count(DISTINCT invoice_no)::BIGINT AS n_invoices
FROM (SELECT *, coalesce(customer_id, '') AS cust FROM purchases WHERE quantity > 0) k GROUP BY cust
