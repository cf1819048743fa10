-- Rows of each staging table (staging keeps every row).
SELECT 'stg_customers' AS model, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'stg_products', count(*) FROM products
UNION ALL SELECT 'stg_orders', count(*) FROM shop_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM order_items
UNION ALL SELECT 'stg_events', count(*) FROM web_events
UNION ALL SELECT 'stg_payments', count(*) FROM payments
UNION ALL SELECT 'stg_shipments', count(*) FROM shipments
UNION ALL SELECT 'stg_support_tickets', count(*) FROM support_tickets
