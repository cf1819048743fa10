-- Per customer, captured payments on their known orders.
SELECT o.customer_id, count(*) FILTER (WHERE p.payment_status = 'captured')::BIGINT AS successful_payments
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
