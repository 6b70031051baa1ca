SELECT count(*)::BIGINT AS n_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '')::BIGINT AS n_null_customer,
       count(*) FILTER (WHERE quantity <= 0)::BIGINT AS n_nonpositive,
       count(*) FILTER (WHERE country NOT IN (SELECT country FROM countries))::BIGINT AS n_unlisted_country,
       count(*) FILTER (WHERE received_ts > invoice_ts + INTERVAL 24 HOURS)::BIGINT AS n_late
FROM purchases
