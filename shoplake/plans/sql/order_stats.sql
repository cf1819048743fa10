-- Per customer order metrics at 2024-07-01.
SELECT customer_id,
       count(*)::BIGINT AS total_orders,
       coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
       (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
         / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
       date_diff('day', max(order_date)::DATE, DATE '2024-07-01')::INTEGER AS days_since_last_order,
       (count(*) FILTER (WHERE status = 'returned'))::DOUBLE / count(*) AS return_rate
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
