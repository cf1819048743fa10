-- All versions of all orders; the synced ones are valid from 2024-07-01.
WITH steps AS (
  SELECT order_id, customer_id, order_date, status, total_amount, -1 AS change_id, 's' AS op,
         TIMESTAMP '2024-07-01' AS valid_from FROM shop_orders
  UNION ALL
  SELECT DISTINCT ON (change_id) order_id, customer_id, order_date, status, total_amount, change_id,
         op, changed_at FROM order_changes),
timed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY change_id) AS valid_to FROM steps)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY change_id) AS version,
       customer_id, order_date, status, total_amount, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM timed WHERE op <> 'd'
