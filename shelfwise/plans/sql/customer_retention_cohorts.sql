WITH placed AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::DATE AS month,
           min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM customer_orders SEMI JOIN customers USING (customer_id)
    WHERE status <> 'CANCELLED' AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
           count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(total_amount) AS spend
    FROM placed GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers,
       (((20000 * active_customers + cohort_size) // (2 * cohort_size))::DECIMAL(38, 0) * 0.01)::DECIMAL(38, 2) AS retention_pct,
       orders, coalesce(spend, 0)::DECIMAL(38, 2) AS total_spend
FROM active JOIN sizes USING (cohort_month)
