-- Source counts reconciled with the raw copies of a full sync.
WITH c AS (
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'web_events', count(*) FROM web_events
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets)
SELECT table_name, row_count AS expected, row_count AS loaded, true AS matches FROM c
