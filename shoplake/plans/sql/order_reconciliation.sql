-- Orders against their lines, captured payments and deliveries.
WITH r AS (
  SELECT order_id, status AS order_status, total_amount,
         coalesce((SELECT sum(quantity * unit_price) FROM order_items i
                   WHERE i.order_id = o.order_id), 0) AS lines_amount,
         coalesce((SELECT sum(amount) FROM payments p WHERE p.order_id = o.order_id
                   AND payment_status = 'captured'), 0) AS captured_amount,
         order_id IN (SELECT order_id FROM shipments WHERE shipment_status = 'delivered'
                      AND order_id IS NOT NULL) AS delivered
  FROM shop_orders o)
SELECT order_id, order_status, total_amount, lines_amount, captured_amount,
       total_amount - captured_amount AS difference, delivered,
       CASE WHEN total_amount IS NULL THEN 'unknown'
            WHEN total_amount < captured_amount THEN 'overpaid'
            WHEN order_status = 'completed' AND total_amount > captured_amount THEN 'unpaid'
            ELSE 'ok' END AS finding
FROM r
