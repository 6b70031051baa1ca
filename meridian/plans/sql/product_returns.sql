WITH running AS (
    SELECT product_id, customer_id, quantity,
           sum(quantity) OVER (PARTITION BY product_id, customer_id ORDER BY invoice_ts, quantity <= 0
                               ROWS UNBOUNDED PRECEDING) AS total
    FROM (SELECT DISTINCT * FROM purchases WHERE customer_id <> '')),
held AS (
    SELECT product_id, sum(greatest(quantity, 0)) AS sold, sum(quantity) - least(min(total), 0) AS kept
    FROM running GROUP BY product_id, customer_id)
SELECT product_id, count(*) FILTER (sold > 0) AS buyers, count(*) FILTER (kept > 0) AS keepers,
       sum(sold)::BIGINT AS units_sold, sum(kept)::BIGINT AS units_kept
FROM held GROUP BY product_id HAVING max(sold) > 0
