-- Products put in the cart in the 30 days before 2024-07-01 and not ordered since.
WITH a AS (
  SELECT DISTINCT event_id, customer_id, event_ts,
         CASE WHEN json_valid(metadata) THEN
           CASE WHEN json_type(metadata, '$.product_id') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(metadata ->> '$.product_id' AS BIGINT) END END AS product_id
  FROM web_events
  WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL
    AND event_ts > TIMESTAMP '2024-07-01' - INTERVAL 30 DAY AND event_ts <= TIMESTAMP '2024-07-01'),
carts AS (
  SELECT customer_id, product_id, count(*) AS additions, max(event_ts) AS last_added_at
  FROM a WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM order_items i JOIN shop_orders o USING (order_id)
  WHERE o.customer_id = c.customer_id AND i.product_id = c.product_id
    AND o.order_date BETWEEN c.last_added_at AND TIMESTAMP '2024-07-01')
