-- Distinct non-null values outside each enumerated column's allowed list.
WITH d AS (
  SELECT 'shop_orders' AS t, 'status' AS c, (SELECT count(*) FROM shop_orders) AS n,
         (SELECT count(DISTINCT status) FROM shop_orders
          WHERE status NOT IN ('completed', 'returned', 'pending')) AS u
  UNION ALL
  SELECT 'payments', 'payment_status', (SELECT count(*) FROM payments),
         (SELECT count(DISTINCT payment_status) FROM payments
          WHERE payment_status NOT IN ('captured', 'failed', 'refunded'))
  UNION ALL
  SELECT 'shipments', 'shipment_status', (SELECT count(*) FROM shipments),
         (SELECT count(DISTINCT shipment_status) FROM shipments
          WHERE shipment_status NOT IN ('pending', 'shipped', 'delivered', 'returned'))
  UNION ALL
  SELECT 'support_tickets', 'priority', (SELECT count(*) FROM support_tickets),
         (SELECT count(DISTINCT priority) FROM support_tickets
          WHERE priority NOT IN ('low', 'medium', 'high'))
  UNION ALL
  SELECT 'support_tickets', 'status', (SELECT count(*) FROM support_tickets),
         (SELECT count(DISTINCT status) FROM support_tickets WHERE status NOT IN ('open', 'resolved'))
  UNION ALL
  SELECT 'web_events', 'event_type', (SELECT count(*) FROM web_events),
         (SELECT count(DISTINCT event_type) FROM web_events
          WHERE event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'support_ticket')))
SELECT 'accepted_values' AS "check", t AS table_name, c AS "column", n::BIGINT AS element_count,
       u::BIGINT AS unexpected_count, u = 0 AS success FROM d
