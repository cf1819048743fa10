-- The ten customers with the highest lifetime value at 2024-07-01, with churn label.
WITH o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-07-01') AS days,
         (count(*) FILTER (WHERE status = 'returned'))::DOUBLE / count(*) AS rate
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT customer_id, count(*) AS n FROM support_tickets GROUP BY customer_id),
j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.country,
         coalesce(o.lifetime_value, 0.0) AS lifetime_value,
         coalesce(o.total_orders, 0)::BIGINT AS total_orders,
         coalesce(o.days, 999)::INTEGER AS days_since_last_order,
         CASE WHEN coalesce(o.days, 999) > 35 OR coalesce(t.n, 0) >= 2 OR coalesce(o.rate, 0.0) >= 0.30
              THEN 1 ELSE 0 END::INTEGER AS churn_label
  FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN t USING (customer_id))
SELECT (row_number() OVER (ORDER BY lifetime_value DESC, customer_id))::INTEGER AS rank, *
FROM j ORDER BY lifetime_value DESC, customer_id LIMIT 10
