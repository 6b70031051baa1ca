WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', timezone('UTC', invoice_ts))::DATE AS month
    FROM purchases WHERE quantity > 0 AND customer_id <> ''),
firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n_customers FROM firsts GROUP BY cohort),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM months)
SELECT s.cohort, c.month, s.n_customers,
       (SELECT count(*) FROM firsts f JOIN months m USING (customer_id)
        WHERE f.cohort = s.cohort AND m.month = c.month) AS n_active
FROM sizes s JOIN calendar c ON c.month >= s.cohort
