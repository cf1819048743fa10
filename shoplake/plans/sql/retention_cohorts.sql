WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date < TIMESTAMP '2024-07-01'
), first AS (
    SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS customers FROM first GROUP BY cohort
), grid AS (
    SELECT cohort, customers, unnest(generate_series(cohort::TIMESTAMP,
        (SELECT max(month) FROM months)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM sizes
), active AS (
    SELECT cohort, month, count(*) AS buyers FROM months JOIN first USING (customer_id)
    GROUP BY cohort, month
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, customers,
       coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / customers AS retention
FROM grid LEFT JOIN active USING (cohort, month)
