-- NULL counts of three columns of the source tables.
SELECT 'not_null' AS "check", 'customers' AS table_name, 'email' AS "column", count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE email IS NULL)::BIGINT AS unexpected_count,
       count(*) FILTER (WHERE email IS NULL) = 0 AS success FROM customers
UNION ALL
SELECT 'not_null', 'shop_orders', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM shop_orders
UNION ALL
SELECT 'not_null', 'web_events', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM web_events
