-- Z-scores of the eight model features over the training rows at 2024-07-01.
WITH c360 AS (
WITH o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-07-01') AS days_since_last_order,
         (count(*) FILTER (WHERE status = 'returned'))::DOUBLE / count(*) AS return_rate
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (
  SELECT o.customer_id, count(*) FILTER (WHERE p.payment_status = 'captured') AS successful_payments
  FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id),
t AS (SELECT customer_id, count(*) AS opened_tickets FROM support_tickets GROUP BY customer_id),
ev AS (SELECT DISTINCT event_id, customer_id, event_type FROM web_events),
b AS (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_30d,
         count(*) FILTER (WHERE event_type = 'checkout') AS checkout_events_30d
  FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country, c.age, c.signup_date,
         c.is_premium,
         coalesce(o.total_orders, 0)::BIGINT AS total_orders,
         coalesce(o.lifetime_value, 0.0) AS lifetime_value,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value,
         coalesce(o.days_since_last_order, 999)::INTEGER AS days_since_last_order,
         coalesce(o.return_rate, 0.0) AS return_rate,
         coalesce(p.successful_payments, 0)::BIGINT AS successful_payments,
         coalesce(t.opened_tickets, 0)::BIGINT AS support_tickets,
         coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
         coalesce(b.add_to_cart_30d, 0)::BIGINT AS add_to_cart_30d,
         coalesce(b.checkout_events_30d, 0)::BIGINT AS checkout_events_30d,
         CASE WHEN coalesce(b.add_to_cart_30d, 0) = 0 THEN 0.0
              ELSE b.checkout_events_30d::DOUBLE / b.add_to_cart_30d END AS checkout_rate
  FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN p USING (customer_id)
       LEFT JOIN t USING (customer_id) LEFT JOIN b USING (customer_id))
SELECT *, CASE WHEN days_since_last_order > 35 OR support_tickets >= 2 OR return_rate >= 0.30
               THEN 1 ELSE 0 END::INTEGER AS churn_label,
       TIMESTAMP '2024-07-01 00:00:00' AS event_timestamp
FROM j)
SELECT customer_id,
       CASE WHEN age IS NULL THEN NULL WHEN s_age = 0 OR s_age IS NULL THEN 0.0 ELSE (age::DOUBLE - m_age) / s_age END AS age,
       CASE WHEN total_orders IS NULL THEN NULL WHEN s_total_orders = 0 OR s_total_orders IS NULL THEN 0.0 ELSE (total_orders::DOUBLE - m_total_orders) / s_total_orders END AS total_orders,
       CASE WHEN lifetime_value IS NULL THEN NULL WHEN s_lifetime_value = 0 OR s_lifetime_value IS NULL THEN 0.0 ELSE (lifetime_value::DOUBLE - m_lifetime_value) / s_lifetime_value END AS lifetime_value,
       CASE WHEN avg_order_value IS NULL THEN NULL WHEN s_avg_order_value = 0 OR s_avg_order_value IS NULL THEN 0.0 ELSE (avg_order_value::DOUBLE - m_avg_order_value) / s_avg_order_value END AS avg_order_value,
       CASE WHEN days_since_last_order IS NULL THEN NULL WHEN s_days_since_last_order = 0 OR s_days_since_last_order IS NULL THEN 0.0 ELSE (days_since_last_order::DOUBLE - m_days_since_last_order) / s_days_since_last_order END AS days_since_last_order,
       CASE WHEN page_views_30d IS NULL THEN NULL WHEN s_page_views_30d = 0 OR s_page_views_30d IS NULL THEN 0.0 ELSE (page_views_30d::DOUBLE - m_page_views_30d) / s_page_views_30d END AS page_views_30d,
       CASE WHEN support_tickets IS NULL THEN NULL WHEN s_support_tickets = 0 OR s_support_tickets IS NULL THEN 0.0 ELSE (support_tickets::DOUBLE - m_support_tickets) / s_support_tickets END AS support_tickets,
       CASE WHEN return_rate IS NULL THEN NULL WHEN s_return_rate = 0 OR s_return_rate IS NULL THEN 0.0 ELSE (return_rate::DOUBLE - m_return_rate) / s_return_rate END AS return_rate,
       churn_label
FROM c360, (SELECT avg(age::DOUBLE) AS m_age, stddev_pop(age::DOUBLE) AS s_age,
       avg(total_orders::DOUBLE) AS m_total_orders, stddev_pop(total_orders::DOUBLE) AS s_total_orders,
       avg(lifetime_value::DOUBLE) AS m_lifetime_value, stddev_pop(lifetime_value::DOUBLE) AS s_lifetime_value,
       avg(avg_order_value::DOUBLE) AS m_avg_order_value, stddev_pop(avg_order_value::DOUBLE) AS s_avg_order_value,
       avg(days_since_last_order::DOUBLE) AS m_days_since_last_order, stddev_pop(days_since_last_order::DOUBLE) AS s_days_since_last_order,
       avg(page_views_30d::DOUBLE) AS m_page_views_30d, stddev_pop(page_views_30d::DOUBLE) AS s_page_views_30d,
       avg(support_tickets::DOUBLE) AS m_support_tickets, stddev_pop(support_tickets::DOUBLE) AS s_support_tickets,
       avg(return_rate::DOUBLE) AS m_return_rate, stddev_pop(return_rate::DOUBLE) AS s_return_rate FROM c360) s
