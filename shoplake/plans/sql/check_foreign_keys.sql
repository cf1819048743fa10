-- Orphan child rows for the seven declared foreign keys.
WITH d AS (
  SELECT 'shop_orders' AS t, 'customer_id' AS c, (SELECT count(*) FROM shop_orders) AS n,
         (SELECT count(*) FROM shop_orders x WHERE x.customer_id IS NOT NULL
            AND x.customer_id NOT IN (SELECT customer_id FROM customers)) AS u
  UNION ALL
  SELECT 'web_events', 'customer_id', (SELECT count(*) FROM web_events),
         (SELECT count(*) FROM web_events x WHERE x.customer_id IS NOT NULL
            AND x.customer_id NOT IN (SELECT customer_id FROM customers))
  UNION ALL
  SELECT 'support_tickets', 'customer_id', (SELECT count(*) FROM support_tickets),
         (SELECT count(*) FROM support_tickets x WHERE x.customer_id IS NOT NULL
            AND x.customer_id NOT IN (SELECT customer_id FROM customers))
  UNION ALL
  SELECT 'order_items', 'order_id', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM order_items x WHERE x.order_id IS NOT NULL
            AND x.order_id NOT IN (SELECT order_id FROM shop_orders))
  UNION ALL
  SELECT 'payments', 'order_id', (SELECT count(*) FROM payments),
         (SELECT count(*) FROM payments x WHERE x.order_id IS NOT NULL
            AND x.order_id NOT IN (SELECT order_id FROM shop_orders))
  UNION ALL
  SELECT 'shipments', 'order_id', (SELECT count(*) FROM shipments),
         (SELECT count(*) FROM shipments x WHERE x.order_id IS NOT NULL
            AND x.order_id NOT IN (SELECT order_id FROM shop_orders))
  UNION ALL
  SELECT 'order_items', 'product_id', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM order_items x WHERE x.product_id IS NOT NULL
            AND x.product_id NOT IN (SELECT product_id FROM products)))
SELECT 'foreign_key' AS "check", t AS table_name, c AS "column", n::BIGINT AS element_count,
       u::BIGINT AS unexpected_count, u = 0 AS success FROM d
