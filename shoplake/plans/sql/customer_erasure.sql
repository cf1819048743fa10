-- Rows of each table that belong to customer 42 or to an order of theirs.
WITH theirs AS (
  SELECT order_id FROM shop_orders WHERE customer_id = 42 AND order_id IS NOT NULL
  UNION
  SELECT order_id FROM order_changes WHERE customer_id = 42 AND order_id IS NOT NULL),
marked AS (
  SELECT 'customers' AS table_name, coalesce(customer_id = 42, false) AS erased FROM customers
  UNION ALL
  SELECT 'shop_orders' AS table_name, coalesce(customer_id = 42 OR order_id IN (SELECT order_id FROM theirs), false) AS erased FROM shop_orders
  UNION ALL
  SELECT 'order_items' AS table_name, coalesce(order_id IN (SELECT order_id FROM theirs), false) AS erased FROM order_items
  UNION ALL
  SELECT 'payments' AS table_name, coalesce(order_id IN (SELECT order_id FROM theirs), false) AS erased FROM payments
  UNION ALL
  SELECT 'shipments' AS table_name, coalesce(order_id IN (SELECT order_id FROM theirs), false) AS erased FROM shipments
  UNION ALL
  SELECT 'support_tickets' AS table_name, coalesce(customer_id = 42, false) AS erased FROM support_tickets
  UNION ALL
  SELECT 'web_events' AS table_name, coalesce(customer_id = 42, false) AS erased FROM web_events
  UNION ALL
  SELECT 'order_changes' AS table_name, coalesce(customer_id = 42 OR order_id IN (SELECT order_id FROM theirs), false) AS erased FROM order_changes
  UNION ALL
  SELECT 'score_requests' AS table_name, coalesce(customer_id = 42, false) AS erased FROM score_requests)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased,
       count(*) FILTER (WHERE NOT erased) AS rows_left
FROM marked GROUP BY table_name
