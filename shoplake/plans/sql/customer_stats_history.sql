-- Weekly customer feature snapshots, each from data known at its date.
SELECT c.customer_id, TIMESTAMP '2024-06-03 00:00:00' AS event_timestamp, c.age::BIGINT AS age, c.country,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.lifetime_value, 0.0) AS lifetime_value,
       coalesce(o.days, 999)::BIGINT AS days_since_last_order,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
       coalesce(b.tickets, 0)::BIGINT AS behavior_support_tickets
FROM customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-06-03') AS days
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2024-06-03 00:00:00'
  GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events)
  WHERE customer_id IS NOT NULL AND event_ts <= TIMESTAMP '2024-06-03 00:00:00'
  GROUP BY customer_id) b USING (customer_id)
UNION ALL
SELECT c.customer_id, TIMESTAMP '2024-06-10 00:00:00' AS event_timestamp, c.age::BIGINT AS age, c.country,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.lifetime_value, 0.0) AS lifetime_value,
       coalesce(o.days, 999)::BIGINT AS days_since_last_order,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
       coalesce(b.tickets, 0)::BIGINT AS behavior_support_tickets
FROM customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-06-10') AS days
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2024-06-10 00:00:00'
  GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events)
  WHERE customer_id IS NOT NULL AND event_ts <= TIMESTAMP '2024-06-10 00:00:00'
  GROUP BY customer_id) b USING (customer_id)
UNION ALL
SELECT c.customer_id, TIMESTAMP '2024-06-17 00:00:00' AS event_timestamp, c.age::BIGINT AS age, c.country,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.lifetime_value, 0.0) AS lifetime_value,
       coalesce(o.days, 999)::BIGINT AS days_since_last_order,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
       coalesce(b.tickets, 0)::BIGINT AS behavior_support_tickets
FROM customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-06-17') AS days
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2024-06-17 00:00:00'
  GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events)
  WHERE customer_id IS NOT NULL AND event_ts <= TIMESTAMP '2024-06-17 00:00:00'
  GROUP BY customer_id) b USING (customer_id)
UNION ALL
SELECT c.customer_id, TIMESTAMP '2024-06-24 00:00:00' AS event_timestamp, c.age::BIGINT AS age, c.country,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.lifetime_value, 0.0) AS lifetime_value,
       coalesce(o.days, 999)::BIGINT AS days_since_last_order,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
       coalesce(b.tickets, 0)::BIGINT AS behavior_support_tickets
FROM customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-06-24') AS days
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2024-06-24 00:00:00'
  GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events)
  WHERE customer_id IS NOT NULL AND event_ts <= TIMESTAMP '2024-06-24 00:00:00'
  GROUP BY customer_id) b USING (customer_id)
UNION ALL
SELECT c.customer_id, TIMESTAMP '2024-07-01 00:00:00' AS event_timestamp, c.age::BIGINT AS age, c.country,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.lifetime_value, 0.0) AS lifetime_value,
       coalesce(o.days, 999)::BIGINT AS days_since_last_order,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
       coalesce(b.tickets, 0)::BIGINT AS behavior_support_tickets
FROM customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-07-01') AS days
  FROM shop_orders WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY customer_id) o USING (customer_id)
LEFT JOIN (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events)
  WHERE customer_id IS NOT NULL AND event_ts <= TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY customer_id) b USING (customer_id)
