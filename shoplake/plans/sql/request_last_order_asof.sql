-- Each scoring request with its customer's newest order in [received_at - 30 days, received_at].
WITH r AS (SELECT row_number() OVER () AS rid, request_id, customer_id, received_at FROM score_requests),
m AS (
  SELECT r.rid, o.order_id, o.status, o.total_amount, o.order_date,
         row_number() OVER (PARTITION BY r.rid ORDER BY o.order_date DESC, o.order_id DESC) AS rn
  FROM r JOIN shop_orders o
    ON o.customer_id = r.customer_id
   AND o.order_date <= r.received_at
   AND o.order_date >= r.received_at - INTERVAL 30 DAY)
SELECT r.request_id, r.customer_id, r.received_at, m.order_id, m.status, m.total_amount, m.order_date
FROM r LEFT JOIN m ON m.rid = r.rid AND m.rn = 1
