-- Whole-table summary of customer_360 at 2024-07-01.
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
SELECT count(*)::BIGINT AS n_rows, 21 AS n_columns,
       (count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE country IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE signup_date IS NULL) + count(*) FILTER (WHERE is_premium IS NULL) + count(*) FILTER (WHERE total_orders IS NULL) + count(*) FILTER (WHERE lifetime_value IS NULL OR isnan(lifetime_value)) + count(*) FILTER (WHERE avg_order_value IS NULL OR isnan(avg_order_value)) + count(*) FILTER (WHERE days_since_last_order IS NULL) + count(*) FILTER (WHERE return_rate IS NULL OR isnan(return_rate)) + count(*) FILTER (WHERE successful_payments IS NULL) + count(*) FILTER (WHERE support_tickets IS NULL) + count(*) FILTER (WHERE page_views_30d IS NULL) + count(*) FILTER (WHERE add_to_cart_30d IS NULL) + count(*) FILTER (WHERE checkout_events_30d IS NULL) + count(*) FILTER (WHERE checkout_rate IS NULL OR isnan(checkout_rate)) + count(*) FILTER (WHERE churn_label IS NULL) + count(*) FILTER (WHERE event_timestamp IS NULL))::BIGINT AS missing_cells,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c360)))::BIGINT AS duplicate_rows,
       ((count(customer_id) = 0)::INTEGER + (count(first_name) = 0)::INTEGER + (count(last_name) = 0)::INTEGER + (count(email) = 0)::INTEGER + (count(country) = 0)::INTEGER + (count(age) = 0)::INTEGER + (count(signup_date) = 0)::INTEGER + (count(is_premium) = 0)::INTEGER + (count(total_orders) = 0)::INTEGER + (count(lifetime_value) = 0)::INTEGER + (count(avg_order_value) = 0)::INTEGER + (count(days_since_last_order) = 0)::INTEGER + (count(return_rate) = 0)::INTEGER + (count(successful_payments) = 0)::INTEGER + (count(support_tickets) = 0)::INTEGER + (count(page_views_30d) = 0)::INTEGER + (count(add_to_cart_30d) = 0)::INTEGER + (count(checkout_events_30d) = 0)::INTEGER + (count(checkout_rate) = 0)::INTEGER + (count(churn_label) = 0)::INTEGER + (count(event_timestamp) = 0)::INTEGER)::INTEGER AS empty_columns,
       (((count(customer_id) = 0) OR (count(customer_id) = count(*) AND min(customer_id) = max(customer_id)))::INTEGER + ((count(first_name) = 0) OR (count(first_name) = count(*) AND min(first_name) = max(first_name)))::INTEGER + ((count(last_name) = 0) OR (count(last_name) = count(*) AND min(last_name) = max(last_name)))::INTEGER + ((count(email) = 0) OR (count(email) = count(*) AND min(email) = max(email)))::INTEGER + ((count(country) = 0) OR (count(country) = count(*) AND min(country) = max(country)))::INTEGER + ((count(age) = 0) OR (count(age) = count(*) AND min(age) = max(age)))::INTEGER + ((count(signup_date) = 0) OR (count(signup_date) = count(*) AND min(signup_date) = max(signup_date)))::INTEGER + ((count(is_premium) = 0) OR (count(is_premium) = count(*) AND min(is_premium) = max(is_premium)))::INTEGER + ((count(total_orders) = 0) OR (count(total_orders) = count(*) AND min(total_orders) = max(total_orders)))::INTEGER + ((count(lifetime_value) = 0) OR (count(lifetime_value) = count(*) AND min(lifetime_value) = max(lifetime_value)))::INTEGER + ((count(avg_order_value) = 0) OR (count(avg_order_value) = count(*) AND min(avg_order_value) = max(avg_order_value)))::INTEGER + ((count(days_since_last_order) = 0) OR (count(days_since_last_order) = count(*) AND min(days_since_last_order) = max(days_since_last_order)))::INTEGER + ((count(return_rate) = 0) OR (count(return_rate) = count(*) AND min(return_rate) = max(return_rate)))::INTEGER + ((count(successful_payments) = 0) OR (count(successful_payments) = count(*) AND min(successful_payments) = max(successful_payments)))::INTEGER + ((count(support_tickets) = 0) OR (count(support_tickets) = count(*) AND min(support_tickets) = max(support_tickets)))::INTEGER + ((count(page_views_30d) = 0) OR (count(page_views_30d) = count(*) AND min(page_views_30d) = max(page_views_30d)))::INTEGER + ((count(add_to_cart_30d) = 0) OR (count(add_to_cart_30d) = count(*) AND min(add_to_cart_30d) = max(add_to_cart_30d)))::INTEGER + ((count(checkout_events_30d) = 0) OR (count(checkout_events_30d) = count(*) AND min(checkout_events_30d) = max(checkout_events_30d)))::INTEGER + ((count(checkout_rate) = 0) OR (count(checkout_rate) = count(*) AND min(checkout_rate) = max(checkout_rate)))::INTEGER + ((count(churn_label) = 0) OR (count(churn_label) = count(*) AND min(churn_label) = max(churn_label)))::INTEGER + ((count(event_timestamp) = 0) OR (count(event_timestamp) = count(*) AND min(event_timestamp) = max(event_timestamp)))::INTEGER)::INTEGER AS constant_columns
FROM c360
