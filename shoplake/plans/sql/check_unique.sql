-- Number of distinct non-null values occurring more than once, per key column.
WITH d AS (
  SELECT 'customers' AS t, 'customer_id' AS c, (SELECT count(*) FROM customers) AS n,
         (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS u
  UNION ALL
  SELECT 'customers', 'email', (SELECT count(*) FROM customers),
         (SELECT count(*) FROM (SELECT email FROM customers WHERE email IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'order_items', 'item_id', (SELECT count(*) FROM order_items),
         (SELECT count(*) FROM (SELECT item_id FROM order_items WHERE item_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL
  SELECT 'web_events', 'event_id', (SELECT count(*) FROM web_events),
         (SELECT count(*) FROM (SELECT event_id FROM web_events WHERE event_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)))
SELECT 'unique' AS "check", t AS table_name, c AS "column", n::BIGINT AS element_count,
       u::BIGINT AS unexpected_count, u = 0 AS success FROM d
