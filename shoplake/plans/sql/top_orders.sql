-- The ten largest order rows of the operations overview.
WITH v AS (
  SELECT o.order_id, o.status AS order_status, p.payment_status, s.shipment_status, o.total_amount
  FROM shop_orders o
  LEFT JOIN payments p ON p.order_id = o.order_id
  LEFT JOIN shipments s ON s.order_id = o.order_id)
SELECT (row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id, payment_status NULLS LAST,
                                    shipment_status NULLS LAST, order_status NULLS LAST))::INTEGER AS rank,
       order_id, order_status, payment_status, shipment_status, total_amount
FROM v
ORDER BY total_amount DESC NULLS LAST, order_id, payment_status NULLS LAST, shipment_status NULLS LAST,
         order_status NULLS LAST
LIMIT 10
