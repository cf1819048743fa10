-- Each order with its payment and shipment statuses, one row per pair.
SELECT o.order_id, o.customer_id, o.status AS order_status, p.payment_status, s.shipment_status,
       o.total_amount, o.order_date
FROM shop_orders o
LEFT JOIN payments p ON p.order_id = o.order_id
LEFT JOIN shipments s ON s.order_id = o.order_id
